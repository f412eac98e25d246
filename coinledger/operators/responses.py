"""From landed chart API attempts to per-request outcomes and aligned samples.

The landed table holds one row per HTTP attempt. Identical landing copies are
collapsed by ``response_id``; a request succeeds through its lowest attempt
with a 2xx/3xx status, and only that attempt's body is ever decoded.

Everything here is a narrow transformation or a partial aggregation keyed by
``request_id``: the per-request aggregation keeps only the chosen body per map
task, and the per-request sample extraction reuses that same hash partitioning,
so decoding a body never costs a second shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.functions import distance_to_midnight, epoch_ms_to_utc, is_success_status, normalize_id
from coinledger.session import materialize

MAX_ATTEMPTS = 5
SERIES_INDEX = {name: i for i, name in enumerate(schemas.SERIES_NAMES)}


# --- attempts ---------------------------------------------------------------------------


def landed_attempts(raw: DataFrame, max_attempts: int | None = None) -> DataFrame:
    """Landed attempts with normalised coin ids (and, optionally, attempts beyond the limit dropped)."""
    df = raw.withColumn("id", normalize_id("id")) if "id" in raw.columns else raw
    if max_attempts is not None:
        df = df.where(F.col("attempt").between(1, max_attempts))
    return df


def distinct_attempts(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``response_id`` (landing copies are identical), ids normalised.

    Only the requested columns travel through the de-duplicating shuffle; the
    body is left out unless asked for.
    """
    cols = columns or [c for c in raw.columns if c != "body"]
    if "response_id" not in cols:
        cols = ["response_id", *cols]
    # Copies of one response_id are identical rows, so a plain distinct is exact; it plans
    # as a hash aggregation on the row, unlike first()-per-column de-duplication.
    return landed_attempts(raw.select(*cols)).distinct()


# --- bodies -----------------------------------------------------------------------------


def parse_chart_body(body: Column | str = "body") -> Column:
    """Parse a chart body; malformed JSON gives a struct of nulls, an absent list a null field.

    Text behind the object makes the body malformed; the parser alone would stop at the object's end.
    """
    c = F.col(body) if isinstance(body, str) else body
    ends = F.rtrim(c, F.lit(" \t\r\n")).endswith("}")
    return F.from_json(F.when(ends, c).when(c.isNotNull(), F.lit("")), schemas.CHART_BODY)


def _pairs_valid(arr: Column) -> Column:
    return arr.isNotNull() & F.forall(arr, lambda p: p.isNotNull() & (F.size(p) == 2) & F.get(p, 0).isNotNull())


def body_well_formed(j: Column) -> Column:
    """A JSON object whose three lists are all present and hold ``[number, number|null]`` pairs."""
    return _pairs_valid(j["prices"]) & _pairs_valid(j["market_caps"]) & _pairs_valid(j["total_volumes"])


def _timestamps(arr: Column) -> Column:
    return F.transform(F.coalesce(arr, F.array()), lambda p: F.get(p, 0).cast("long"))


def _common_timestamps(j: Column) -> Column:
    """The timestamps that occur in all three lists (a hash intersection, no explode)."""
    common = F.array_intersect(
        F.array_intersect(_timestamps(j["prices"]), _timestamps(j["market_caps"])),
        _timestamps(j["total_volumes"]),
    )
    return F.filter(common, lambda t: t.isNotNull())


def body_has_common_timestamp(j: Column) -> Column:
    """Whether some timestamp occurs in all three lists."""
    return F.size(_common_timestamps(j)) > 0


def body_points(j: Column) -> Column:
    """All points of a parsed body as ``array<struct<series_idx, series, pos, timestamp_ms, value>>``."""
    def tagger(name: str):
        def tag(p: Column, i: Column) -> Column:
            return F.struct(
                F.lit(SERIES_INDEX[name]).alias("series_idx"),
                F.lit(name).alias("series"),
                i.alias("pos"),
                F.get(p, 0).cast("long").alias("timestamp_ms"),
                F.get(p, 1).alias("value"),
            )

        return tag

    parts = [
        F.transform(F.coalesce(j[name], F.array().cast(schemas.CHART_BODY[name].dataType)), tagger(name))
        for name in schemas.SERIES_NAMES
    ]
    return F.concat(*parts)


def with_parsed_body(df: DataFrame, body: str = "body", out: str = "_j") -> DataFrame:
    """Add the parsed body as a column, so every later use shares one parse.

    The parse sits in a generator that makes one row of each row: the optimizer
    would copy a plain column into every later filter and field access.
    """
    return df.select("*", F.explode(F.array(parse_chart_body(body))).alias(out))


def classify_attempt_kind(status: Column, j: Column) -> Column:
    """Usability of one attempt from its status and parsed body: transport, http_error, bad_body, empty or ok."""
    return (
        F.when(status.isNull(), F.lit("transport"))
        .when(status >= 400, F.lit("http_error"))
        .when(status < 200, F.lit("http_error"))
        .when(~F.coalesce(body_well_formed(j), F.lit(False)), F.lit("bad_body"))
        .when(~body_has_common_timestamp(j), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Successful-status attempts with an unusable body, once per ``response_id``, with the raw body.

    ``reason`` is ``parse`` (not an object of three lists of pairs) or ``empty``
    (the lists share no timestamp). Only 2xx/3xx rows are de-duplicated, so
    error pages never travel through the shuffle.
    """
    ok = landed_attempts(raw).where(is_success_status("http_status"))
    a = ok.select("response_id", "request_id", "id", "job", "run_date", "attempt", "http_status", "body").distinct()
    j = F.col("_j")
    reason = F.when(~F.coalesce(body_well_formed(j), F.lit(False)), F.lit("parse")).when(
        ~body_has_common_timestamp(j), F.lit("empty")
    )
    return with_parsed_body(a).withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_j")


# --- requests ---------------------------------------------------------------------------


def resolve_requests(raw: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One row per ``request_id``: the outcome of up to ``max_attempts`` attempts.

    ``ok`` is true when some attempt has a 2xx/3xx status; ``attempt`` and
    ``http_status`` are then the lowest such attempt's, else the highest
    attempt's. ``body`` is the successful attempt's body (null otherwise),
    ``error`` the last attempt's error text, and ``requested_at`` the time of
    the attempt that decided the outcome. A transport error (null status) never
    succeeds. Landing copies cannot change any of these values, so no separate
    de-duplication pass is needed.
    """
    a = landed_attempts(raw, max_attempts).withColumn("_ok", is_success_status("http_status"))
    hit = F.expr(
        "min_by(named_struct('attempt', attempt, 'http_status', http_status,"
        " 'requested_at', requested_at, 'response_id', response_id), attempt) FILTER (WHERE _ok)"
    )
    last = F.max_by(
        F.struct(
            F.col("attempt").alias("attempt"),
            F.col("http_status").alias("http_status"),
            F.col("requested_at").alias("requested_at"),
        ),
        "attempt",
    )
    g = a.groupBy("request_id").agg(
        F.min("id").alias("id"),
        F.min("job").alias("job"),
        F.min("run_date").alias("run_date"),
        F.min("pass_no").alias("pass_no"),
        F.min("days").alias("days"),
        hit.alias("_hit"),
        last.alias("_last"),
        # Aggregates of their own: a query that doesn't use the texts neither reads nor shuffles them.
        F.expr("min_by(body, attempt) FILTER (WHERE _ok)").alias("_body"),
        F.max_by("error", "attempt").alias("_error"),
    )
    ok = F.col("_hit").isNotNull()
    return g.select(
        "request_id",
        "id",
        "job",
        "run_date",
        "pass_no",
        "days",
        ok.alias("ok"),
        F.when(ok, F.col("_hit.attempt")).otherwise(F.col("_last.attempt")).alias("attempt"),
        F.when(ok, F.col("_hit.http_status")).otherwise(F.col("_last.http_status")).alias("http_status"),
        F.when(ok, F.col("_hit.requested_at")).otherwise(F.col("_last.requested_at")).alias("requested_at"),
        F.col("_hit.response_id").alias("response_id"),
        F.col("_body").alias("body"),
        F.when(ok, F.lit(None).cast("string"))
        .otherwise(
            F.coalesce(
                F.col("_error"),
                F.concat(F.lit("HTTP "), F.coalesce(F.col("_last.http_status").cast("string"), F.lit("transport error"))),
            )
        )
        .alias("error"),
    )


def with_body_checks(requests: DataFrame) -> DataFrame:
    """Add ``well_formed``, ``has_samples`` and ``usable`` (ok, parsed and with a sample) per request."""
    df = with_parsed_body(requests)
    well = F.col("ok") & F.coalesce(body_well_formed(F.col("_j")), F.lit(False))
    has = F.col("ok") & body_has_common_timestamp(F.col("_j"))
    return (
        df.withColumn("well_formed", well)
        .withColumn("has_samples", has)
        .withColumn("usable", F.col("well_formed") & F.col("has_samples"))
        .withColumn(
            "reason",
            F.when(~F.col("ok"), F.lit("fetch"))
            .when(~F.col("well_formed"), F.lit("parse"))
            .when(~F.col("has_samples"), F.lit("empty")),
        )
        .withColumn(
            "failure",
            F.when(~F.col("ok"), F.col("error"))
            .when(~F.col("well_formed"), F.lit("unparseable chart body"))
            .when(~F.col("has_samples"), F.lit("empty price series")),
        )
        .drop("_j")
    )


def split_failures(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Separate usable requests from per-request error rows; one bad coin never stops the others."""
    checked = requests if "usable" in requests.columns else with_body_checks(requests)
    good = checked.where(F.col("usable"))
    errors = checked.where(~F.col("usable")).select(
        "request_id", "id", "job", "run_date", "pass_no", "reason", F.col("failure").alias("error")
    )
    return good, errors


# --- points and samples -----------------------------------------------------------------


def decode_charts(requests: DataFrame) -> DataFrame:
    """One row per list element of each successful body: ``request_id, id, series, pos, timestamp_ms, value``.

    Bodies that do not parse give no rows, and an absent list gives none for its series.
    """
    ok = with_parsed_body(requests.where(F.col("ok")).select("request_id", "id", "body"))
    pts = ok.select("request_id", "id", F.explode(body_points(F.col("_j"))).alias("p"))
    return pts.select(
        "request_id",
        "id",
        F.col("p.series").alias("series"),
        F.col("p.pos").alias("pos"),
        F.col("p.timestamp_ms").alias("timestamp_ms"),
        F.col("p.value").alias("value"),
    )


_REQUEST_ATTRS = ("request_id", "id", "job", "run_date", "pass_no", "requested_at")


def _grouped_points(requests: DataFrame, extra: tuple[str, ...]) -> DataFrame:
    keep = [c for c in (*_REQUEST_ATTRS, *extra) if c in requests.columns]
    ok = with_parsed_body(requests.where(F.col("ok")).select(*keep, "body"))
    return ok.select(*keep, F.explode(body_points(F.col("_j"))).alias("p")).select(
        *keep,
        F.col("p.series_idx").alias("s"),
        F.col("p.pos").alias("pos"),
        F.col("p.timestamp_ms").alias("timestamp_ms"),
        F.col("p.value").alias("value"),
    ), keep


def align_series(requests: DataFrame) -> DataFrame:
    """Per request, the inner join of the three series on timestamp (repeats multiply: k*l*m rows).

    Points of one request sit in one partition already, so the join is done by
    grouping each timestamp's values and expanding their cross product, with no
    extra shuffle.
    """
    pts, keep = _grouped_points(requests, ())
    g = pts.groupBy(*keep, "timestamp_ms").agg(
        *[
            # values are wrapped in a struct because collect_list drops nulls
            F.expr(f"collect_list(named_struct('v', value)) FILTER (WHERE s = {i})").alias(f"_v{i}")
            for i in range(len(schemas.SERIES_NAMES))
        ]
    )
    combos = F.flatten(
        F.transform(
            F.col("_v0"),
            lambda p: F.flatten(
                F.transform(
                    F.col("_v1"),
                    lambda c: F.transform(
                        F.col("_v2"),
                        lambda v: F.struct(p["v"].alias("price"), c["v"].alias("market_cap"), v["v"].alias("total_volume")),
                    ),
                )
            ),
        )
    )
    out = g.select(*keep, "timestamp_ms", F.explode(combos).alias("x"))
    return out.select(
        "request_id",
        "id",
        "timestamp_ms",
        epoch_ms_to_utc("timestamp_ms").alias("timestamp_utc"),
        F.col("x.price").alias("price"),
        F.col("x.market_cap").alias("market_cap"),
        F.col("x.total_volume").alias("total_volume"),
    )


def request_samples(requests: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Samples of each successful body: timestamps present in all three lists, first occurrence in each.

    Values may be null. The grouping key starts with ``request_id`` and the input
    is already partitioned by it, so this is a per-partition aggregation.
    """
    pts, keep = _grouped_points(requests, extra)
    vals = [
        F.expr(f"min_by(value, pos) FILTER (WHERE s = {i})").alias(col)
        for i, col in enumerate(("price", "market_cap", "total_volume"))
    ]
    present = [F.expr(f"bool_or(s = {i})").alias(f"_has{i}") for i in range(3)]
    g = pts.groupBy(*keep, "timestamp_ms").agg(*vals, *present)
    return g.where(F.col("_has0") & F.col("_has1") & F.col("_has2")).select(
        *keep,
        "timestamp_ms",
        epoch_ms_to_utc("timestamp_ms").alias("timestamp_utc"),
        "price",
        "market_cap",
        "total_volume",
    )


def parse_once(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes and samples of requests whose bodies are read and parsed a single time.

    Outcomes are the requests with ``usable`` and ``failure`` (see
    ``with_body_checks``) in place of the body; samples are those of
    ``request_samples`` for the usable ones. Both read one checkpoint of decoded
    numbers, so a run with several outputs neither stores bodies nor parses them again.
    """
    keep = [c for c in requests.columns if c != "body"]
    j = F.col("_j")
    well = F.col("ok") & F.coalesce(body_well_formed(j), F.lit(False))
    # judged in a generator of its own: beside the explode below, the whole body would be judged again for each of its points
    judged = F.inline(F.array(F.struct(well.alias("_well"), F.when(well, body_points(j)).alias("_points"))))
    points = with_parsed_body(requests).select(*keep, judged).select(*keep, "_well", F.explode_outer("_points").alias("p"))
    value = "min_by(p.value, p.pos) FILTER (WHERE p.series_idx = {})"
    decoded = points.groupBy(*keep, "_well", F.col("p.timestamp_ms").alias("timestamp_ms")).agg(
        *[F.expr(value.format(i)).alias(c) for i, c in enumerate(("price", "market_cap", "total_volume"))],
        *[F.coalesce(F.expr(f"bool_or(p.series_idx = {i})"), F.lit(False)).alias(f"_has{i}") for i in range(3)],
    )
    sample = F.col("_has0") & F.col("_has1") & F.col("_has2")
    decoded = materialize(decoded.withColumn("_sample", sample).drop("_has0", "_has1", "_has2"))
    samples = decoded.where("_sample").select(
        *keep, "timestamp_ms", epoch_ms_to_utc("timestamp_ms").alias("timestamp_utc"), "price", "market_cap", "total_volume"
    )
    outcomes = decoded.groupBy(*keep, "_well").agg(F.bool_or("_sample").alias("usable"))
    failure = F.when(~F.col("ok"), F.col("error")).when(~F.col("_well"), "unparseable chart body").when(~F.col("usable"), "empty price series")
    return outcomes.withColumn("failure", failure).drop("_well"), samples


def with_midnight_samples(attempts: DataFrame) -> DataFrame:
    """Landed attempts whose ``body`` is reduced to the one sample that a daily load takes from it.

    That is the sample nearest 00:00 UTC of the run day, the earlier one of two as
    near, with its first value in each list. A malformed body becomes null, one
    without samples a sample of nulls. Each row is reduced where it is read, so no
    text is shuffled or stored when ``resolve_requests`` then picks the attempts.
    """
    nearest = F.array_min(
        F.transform(_common_timestamps(F.col("_j")), lambda t: F.struct(distance_to_midnight(t, "run_date"), t.alias("timestamp_ms")))
    )
    found = F.when(body_well_formed(F.col("_j")), F.struct(nearest["timestamp_ms"].alias("timestamp_ms")))
    # found in a generator of its own: otherwise it would be worked out again for each point it is compared with
    judged = with_parsed_body(attempts).select("*", F.explode(F.array(found)).alias("_found"))
    at = F.col("_found.timestamp_ms")

    def value(name: str) -> Column:
        return F.get(F.get(F.filter(F.col("_j")[name], lambda p: F.get(p, 0).cast("long") == at), 0), 1)

    values = [value(series).alias(c) for series, c in zip(schemas.SERIES_NAMES, ("price", "market_cap", "total_volume"), strict=True)]
    sample = F.when(F.col("_found").isNotNull(), F.struct(at.alias("timestamp_ms"), *values))
    return judged.select(*[sample.alias(c) if c == "body" else c for c in attempts.columns])


def midnight_requests(attempts: DataFrame) -> DataFrame:
    """Requests of attempts from ``with_midnight_samples``: with ``usable``, ``failure`` and their ``sample``, computed once."""
    requests = resolve_requests(attempts)
    usable = F.col("ok") & F.col("body.timestamp_ms").isNotNull()
    failure = (
        F.when(~F.col("ok"), F.col("error"))
        .when(F.col("body").isNull(), "unparseable chart body")
        .when(~usable, "empty price series")
    )
    keep = [c for c in requests.columns if c != "body"]
    return materialize(requests.select(*keep, usable.alias("usable"), failure.alias("failure"), F.col("body").alias("sample")))


def pool_samples(samples: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One sample per ``(id, timestamp_ms)`` across requests: the latest request's values win.

    Latest means the latest ``requested_at``, then the highest ``request_id``.
    A partial aggregation on ``(id, timestamp_ms)``, so a coin holding most of
    the samples is still spread over many tasks. Columns ``within`` follow from the
    timestamp; samples already partitioned by them are not shuffled again.
    """
    order = F.struct(F.col("requested_at"), F.col("request_id"))
    vals = F.struct("price", "market_cap", "total_volume")
    g = samples.groupBy("id", *within, "timestamp_ms").agg(F.max_by(vals, order).alias("v"))
    return g.select(
        "id",
        "timestamp_ms",
        epoch_ms_to_utc("timestamp_ms").alias("timestamp_utc"),
        F.col("v.price").alias("price"),
        F.col("v.market_cap").alias("market_cap"),
        F.col("v.total_volume").alias("total_volume"),
    )


def aligned_samples(raw: DataFrame, where: Column | None = None) -> DataFrame:
    """All unique samples per coin from successful responses (optionally of selected attempts only)."""
    src = raw if where is None else raw.where(where)
    return pool_samples(request_samples(resolve_requests(src)))


def latest_request(requests: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``, the request with the latest ``requested_at``, then highest ``request_id``.

    The choice is made on a narrow projection and applied with a semi-join on
    ``request_id``; the requests keep their partitioning by ``request_id``, so
    bodies are not shuffled again.
    """
    chosen = (
        requests.select(*keys, "request_id", "requested_at")
        .groupBy(*keys)
        .agg(F.max_by("request_id", F.struct("requested_at", "request_id")).alias("request_id"))
        .select("request_id")
    )
    return requests.join(chosen, "request_id", "left_semi")
