"""Edge cases on small hand-built rows, each checked against values worked out by hand.

D is 2025-12-01, whose midnight is 1764547200000 ms.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.functions import pct_return, row_pct_return
from coinledger.operators import facts, queue, responses, series
from coinledger.plans import daily
from coinledger.sources import MissingColumnError, scan_facts, scan_universe

D = dt.date(2025, 12, 1)
M = 1764547200000
MIN = 60_000
UTC = dt.timezone.utc
NOW = "2025-12-01T06:00:00Z"


def _attempt(spark, rows):
    """Landed attempts: (response_id, request_id, id, job, run_date, pass_no, attempt, requested_at, http_status, body)."""
    full = [
        (r[0], r[1], r[2], r[3], r[4], r[5], r[6], 5, r[7], r[7], r[8], r[9], None if r[8] == 200 else "failed")
        for r in rows
    ]
    return spark.createDataFrame(full, schemas.CHART_RESPONSES)


def _body(prices, caps=None, vols=None):
    caps = prices if caps is None else caps
    vols = prices if vols is None else vols
    return json.dumps({"prices": prices, "market_caps": caps, "total_volumes": vols})


def _samples(spark, rows):
    return spark.createDataFrame(rows, "id string, timestamp_ms bigint, price double, market_cap double, total_volume double")


# --- nearest sample -----------------------------------------------------------------------


def _pick(spark, rows, max_distance_ms=None):
    targets = spark.createDataFrame([("c", D)], "id string, date date")
    out = series.nearest_to_midnight(_samples(spark, rows), targets, max_distance_ms).collect()
    assert len(out) == 1
    return out[0]


def test_nearest_prefers_closer_later_sample(spark):
    r = _pick(spark, [("c", M - 10 * MIN, 100.0, 1.0, 1.0), ("c", M + 5 * MIN, 101.0, 1.0, 1.0)])
    assert r.price == 101.0 and r.distance_ms == 5 * MIN


def test_nearest_tie_goes_to_earlier_sample(spark):
    r = _pick(spark, [("c", M - 5 * MIN, 100.0, 1.0, 1.0), ("c", M + 5 * MIN, 101.0, 1.0, 1.0)])
    assert r.price == 100.0


def test_nearest_has_no_distance_limit_unless_given(spark):
    far = [("c", M + 40 * 86_400_000, 7.0, 1.0, 1.0)]
    assert _pick(spark, far).price == 7.0
    assert _pick(spark, far, max_distance_ms=86_400_000).sample_ms is None


def test_nearest_keeps_nulls_of_the_picked_sample(spark):
    r = _pick(spark, [("c", M - MIN, 5.0, None, 2.0), ("c", M + 2 * MIN, 6.0, 9.0, 9.0)])
    assert r.price == 5.0 and r.market_cap is None and r.total_volume == 2.0


def test_nearest_exact_midnight_and_many_days(spark):
    rows = [("c", M + k * 86_400_000 + off, float(k), 1.0, 1.0) for k in range(-3, 4) for off in (0, 7 * MIN)]
    targets = spark.createDataFrame([("c", D + dt.timedelta(days=k)) for k in range(-3, 4)], "id string, date date")
    out = {r.date: r for r in series.nearest_to_midnight(_samples(spark, rows), targets).collect()}
    for k in range(-3, 4):
        assert out[D + dt.timedelta(days=k)].distance_ms == 0
        assert out[D + dt.timedelta(days=k)].price == float(k)


def test_nearest_matches_brute_force_on_irregular_series(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for coin in ("a", "b"):
        for _ in range(60):
            rows.append((coin, M + rnd.randint(-20, 20) * 86_400_000 + rnd.randint(0, 86_399_999), rnd.random(), 1.0, 1.0))
    rows = list({(r[0], r[1]): r for r in rows}.values())
    days = [D + dt.timedelta(days=k) for k in range(-25, 26)]
    targets = spark.createDataFrame([(c, d) for c in ("a", "b", "z") for d in days], "id string, date date")
    got = {(r.id, r.date): r.sample_ms for r in series.nearest_to_midnight(_samples(spark, rows), targets).collect()}
    for c in ("a", "b"):
        for d in days:
            m = (d - dt.date(1970, 1, 1)).days * 86_400_000
            best = min((r for r in rows if r[0] == c), key=lambda r: (abs(r[1] - m), r[1]))
            assert got[(c, d)] == best[1]
    assert all(got[("z", d)] is None for d in days)


# --- returns --------------------------------------------------------------------------------


def test_calendar_returns_by_exact_day(spark):
    rows = spark.createDataFrame(
        [("c", D, 150.0), ("c", D - dt.timedelta(1), 100.0), ("c", D - dt.timedelta(7), 50.0), ("c", D - dt.timedelta(30), 200.0)],
        "id string, date date, current_price double",
    )
    out = {r.date: r for r in facts.calendar_returns(rows).collect()}
    r = out[D]
    assert r[schemas.RETURN_COLUMNS[0]] == pytest.approx(50.0)
    assert r[schemas.RETURN_COLUMNS[1]] == pytest.approx(200.0)
    assert r[schemas.RETURN_COLUMNS[2]] == pytest.approx(-25.0)


def test_calendar_return_is_null_on_gap_and_zero_base(spark):
    rows = spark.createDataFrame(
        [("c", D, 150.0), ("c", D - dt.timedelta(2), 100.0), ("z", D, 5.0), ("z", D - dt.timedelta(1), 0.0)],
        "id string, date date, current_price double",
    )
    out = {(r.id, r.date): r for r in facts.calendar_returns(rows).collect()}
    assert out[("c", D)][schemas.RETURN_COLUMNS[0]] is None
    assert out[("z", D)][schemas.RETURN_COLUMNS[0]] is None


def test_pct_helpers(spark):
    df = spark.createDataFrame([(150.0, 100.0), (1.0, 0.0), (0.0, 0.0), (None, 1.0)], "a double, b double")
    got = df.select(pct_return("a", "b").alias("p"), row_pct_return("a", "b").alias("r")).collect()
    assert got[0].p == pytest.approx(50.0) and got[1].p is None and math.isinf(got[1].r) and got[2].r is None
    assert got[3].p is None


# --- fact table -------------------------------------------------------------------------------


def test_price_per_day_latest_run_wins(spark):
    t1 = dt.datetime(2025, 12, 1, 1, tzinfo=UTC)
    t2 = dt.datetime(2025, 12, 2, 1, tzinfo=UTC)
    rows = [("c", D, 1.0, t1), ("c", D, 2.0, t2), ("c", D, float("nan"), t2), ("d", D, None, t1)]
    df = spark.createDataFrame(rows, "id string, date date, current_price double, last_pipeline_run_utc timestamp")
    out = {r.id: r.current_price for r in facts.price_per_day(df).collect()}
    assert out == {"c": 2.0, "d": None}


# --- responses --------------------------------------------------------------------------------


def test_first_successful_attempt_wins(spark):
    t = dt.datetime(2025, 12, 1, 0, 5, tzinfo=UTC)
    rows = [
        (1, 10, "c", "daily", D, 1, 1, t, 429, "{}"),
        (2, 10, "c", "daily", D, 1, 2, t, 500, "<html>"),
        (3, 10, "c", "daily", D, 1, 3, t, 200, _body([[M, 1.0]])),
        (4, 10, "c", "daily", D, 1, 4, t, 200, _body([[M, 2.0]])),
        (5, 11, " C ", "daily", D, 1, 1, t, 429, "{}"),
    ] + [(6 + k, 12, "d", "daily", D, 1, k + 1, t, 429, "{}") for k in range(5)]
    out = {r.request_id: r for r in responses.resolve_requests(_attempt(spark, rows)).collect()}
    assert out[10].ok and out[10].attempt == 3 and out[10].http_status == 200
    assert out[11].id == "c" and not out[11].ok
    assert not out[12].ok and out[12].attempt == 5


def test_body_faults_are_isolated(spark):
    t = dt.datetime(2025, 12, 1, 0, 5, tzinfo=UTC)
    # made-up bodies for the test: an error object, truncated JSON, empty lists, a missing list, a good one
    bodies = ['{"error":"x"}', '{"prices":[[1,2', _body([]), json.dumps({"prices": [[M, 1.0]], "market_caps": [[M, 1.0]]}), _body([[M, 1.0]])]
    rows = [(i, i, f"c{i}", "daily", D, 1, 1, t, 200, b) for i, b in enumerate(bodies)]
    rows.append((99, 99, "c99", "daily", D, 1, 1, t, None, None))
    checked = responses.with_body_checks(responses.resolve_requests(_attempt(spark, rows)))
    reasons = {r.id: r.reason for r in checked.collect()}
    assert reasons == {"c0": "parse", "c1": "parse", "c2": "empty", "c3": "parse", "c4": None, "c99": "fetch"}


def test_align_drops_incomplete_times_and_multiplies_repeats(spark):
    t = dt.datetime(2025, 12, 1, 0, 5, tzinfo=UTC)
    b1 = _body([[1, 1.0], [2, 2.0], [3, 3.0]], [[1, 1.0], [2, 2.0]], [[2, 2.0], [3, 3.0]])
    b2 = _body([[5, 1.0], [5, 2.0]], [[5, 3.0], [5, 4.0]], [[5, 6.0], [5, 7.0]])
    reqs = responses.resolve_requests(
        _attempt(spark, [(1, 1, "a", "daily", D, 1, 1, t, 200, b1), (2, 2, "b", "daily", D, 1, 1, t, 200, b2)])
    )
    aligned = responses.align_series(reqs).collect()
    assert sorted(r.timestamp_ms for r in aligned if r.id == "a") == [2]
    assert len([r for r in aligned if r.id == "b"]) == 8
    samples = responses.request_samples(reqs).collect()
    b = [r for r in samples if r.id == "b"]
    assert len(b) == 1 and (b[0].price, b[0].market_cap, b[0].total_volume) == (1.0, 3.0, 6.0)


# --- daily load -------------------------------------------------------------------------------


def _universe(spark, ids):
    return spark.createDataFrame([(i, f"s{i}", f"N {i}", k + 1) for k, i in enumerate(ids)], schemas.UNIVERSE).select(
        "id", "symbol", "name"
    )


def test_daily_load_two_passes_and_queue(spark):
    t = dt.datetime(2025, 12, 1, 0, 5, tzinfo=UTC)
    good = _body([[M - MIN, 10.0], [M + 3 * MIN, 11.0]])
    rows = [
        (1, 1, "ok", "daily", D, 1, 1, t, 200, good),
        (2, 2, "second", "daily", D, 1, 1, t, 429, "{}"),
        (3, 3, "second", "daily", D, 2, 1, t, 200, good),
        (4, 4, "dead", "daily", D, 1, 1, t, 429, "{}"),
        (5, 5, "dead", "daily", D, 2, 1, t, 502, "<html>"),
    ]
    stored = spark.createDataFrame(
        [("have", "shave", "N have", D, 1.0, 1.0, 1.0, None, None, None, dt.datetime(2025, 12, 1, 1, tzinfo=UTC)),
         ("ok", "sok", "N ok", D - dt.timedelta(1), 5.0, 1.0, 1.0, None, None, None, dt.datetime(2025, 11, 30, 1, tzinfo=UTC))],
        schemas.DAILY_FACTS,
    )
    run = daily.daily_update(_universe(spark, ["ok", "second", "dead", "have", "silent"]), stored, _attempt(spark, rows), D, NOW)
    new = {r.id: r for r in run.new_facts.collect()}
    assert set(new) == {"ok", "second"}
    assert new["ok"].current_price == 10.0
    assert new["ok"][schemas.RETURN_COLUMNS[0]] == pytest.approx(100.0)
    log = sorted((r.id, r.status, r.rows) for r in run.status_log.collect())
    assert log == [
        ("dead", "error_first_pass", 0), ("dead", "error_second_pass", 0), ("have", "already_have", 0),
        ("ok", "ok", 1), ("second", "error_first_pass", 0), ("second", "ok_second_pass", 1),
        ("silent", "error_first_pass", 0), ("silent", "error_second_pass", 0),
    ]
    items = {r.id: r for r in run.queue_items.collect()}
    assert set(items) == {"dead", "silent"} and items["dead"].attempts == 1 and items["dead"].status == "queued"
    h = run.health.collect()[0]
    assert h.any_ok and h.n_coins == 5 and h.n_failed == 2


def test_daily_load_total_failure_reports_not_ok(spark):
    t = dt.datetime(2025, 12, 1, 0, 5, tzinfo=UTC)
    rows = [(1, 1, "a", "daily", D, 1, 1, t, 429, "{}"), (2, 2, "a", "daily", D, 2, 1, t, 429, "{}")]
    run = daily.daily_update(_universe(spark, ["a", "b"]), spark.createDataFrame([], schemas.DAILY_FACTS), _attempt(spark, rows), D, NOW)
    assert run.new_facts.count() == 0
    assert not run.health.collect()[0].any_ok
    assert run.queue_items.count() == 2


# --- queue --------------------------------------------------------------------------------------


def _queue(spark, rows):
    return spark.createDataFrame(rows, schemas.RETRY_QUEUE)


def test_upsert_replaces_whole_row_and_keeps_null_stamp(spark):
    old = dt.datetime(2025, 11, 1, tzinfo=UTC)
    stored = _queue(
        spark,
        [
            ("a", "sa", "A", D, "error", 4, "old", old, old),
            ("b", "sb", "B", D, "error", 2, "kept", None, None),
            ("c", "sc", "C", D, "queued", 1, "x", old, old),
            ("c", "sc", "C", D, "queued", 1, "x", old, old),
        ],
    )
    items = queue.new_items(
        spark.createDataFrame([("a", "sa", "A", "boom"), ("b", "sb", "B", "boom")], "id string, symbol string, name string, error string"),
        D,
        NOW,
    )
    out = {(r.id): r for r in queue.upsert_queue(stored, items, NOW).collect() if r.id != "c"}
    assert out["a"].attempts == 1 and out["a"].first_seen_utc == dt.datetime(2025, 12, 1, 6)
    assert out["b"].last_error == "kept" and out["b"].first_seen_utc == dt.datetime(2025, 12, 1, 6)
    # with new items repeats of other keys are merged too, without any they stay
    assert queue.upsert_queue(stored, items, NOW).where(F.col("id") == "c").count() == 1
    assert queue.upsert_queue(stored, items.limit(0), NOW).count() == 4


def test_upsert_ties_go_to_new_items_then_to_the_later_first_seen(spark):
    now, old = dt.datetime(2025, 12, 1, 6, tzinfo=UTC), dt.datetime(2025, 11, 1, tzinfo=UTC)
    stored = _queue(
        spark,
        [
            ("a", "s", "n", D, "error", 4, "stored", old, now),
            ("b", "s", "n", D, "error", None, "no first", None, old),
            ("b", "s", "n", D, "error", None, "early", old - dt.timedelta(days=1), old),
            ("b", "s", "n", D, "error", None, "late", old, old),
            ("c", "s", "n", D, "error", 2, "alone", None, old),
        ],
    )
    items = queue.new_items(spark.createDataFrame([("a", "s", "n", "new")], "id string, symbol string, name string, error string"), D, NOW)
    out = {r.id: (r.last_error, r.attempts) for r in queue.upsert_queue(stored, items, NOW).collect()}
    assert out == {"a": ("new", 1), "b": ("late", None), "c": ("alone", 2)}
    assert queue.upsert_queue(stored, items, NOW).where("first_seen_utc is null").count() == 0


def test_mark_failures_counts_null_attempts_as_zero(spark):
    q = _queue(spark, [("a", "sa", "A", D, "queued", None, None, None, None), ("b", "sb", "B", D, "queued", 3, "", None, None)])
    f = spark.createDataFrame([("a", "HTTP 429")], "id string, error string")
    out = {r.id: r for r in queue.mark_failures(q, f, NOW).collect()}
    assert out["a"].attempts == 1 and out["a"].status == "error" and out["a"].last_error == "HTTP 429"
    assert out["b"].attempts == 3 and out["b"].status == "queued"


def test_order_queue_nulls_last_then_date(spark):
    t = dt.datetime(2025, 12, 1, tzinfo=UTC)
    q = _queue(
        spark,
        [
            ("a", "s", "n", D, "queued", 1, "", None, None),
            ("a", "s", "n", D - dt.timedelta(1), "queued", 1, "", t, None),
            ("a", "s", "n", D - dt.timedelta(2), "queued", 1, "", None, None),
        ],
    )
    got = {r.date: r.seq for r in queue.order_queue(q).collect()}
    assert got == {D - dt.timedelta(1): 1, D - dt.timedelta(2): 2, D: 3}


# --- retry drain --------------------------------------------------------------------------------


def _retry_inputs(spark, d_first: bool):
    """Queue holds D and D-1; their fill order decides whether D sees D-1's filled price."""
    early = dt.datetime(2025, 12, 2, tzinfo=UTC)
    late = dt.datetime(2025, 12, 3, tzinfo=UTC)
    q = _queue(
        spark,
        [
            ("c", "s", "n", D, "queued", 1, "", early if d_first else late, None),
            ("c", "s", "n", D - dt.timedelta(1), "queued", 1, "", late if d_first else early, None),
            ("gone", "s", "n", D, "queued", None, "", early, None),
            ("dead", "s", "n", D, "queued", 2, "", early, None),
        ],
    )
    stored = spark.createDataFrame(
        [("gone", "s", "n", D, None, None, None, None, None, None, early)], schemas.DAILY_FACTS
    )
    t = dt.datetime(2025, 12, 4, 6, 15, tzinfo=UTC)
    body = _body([[M - 86_400_000, 100.0], [M, 150.0]])
    rows = [
        (1, 1, "c", "retry", dt.date(2025, 12, 4), 1, 1, t, 200, body),
        (2, 2, "dead", "retry", dt.date(2025, 12, 4), 1, 1, t, 429, "{}"),
    ]
    return q, stored, _attempt(spark, rows)


# --- readers --------------------------------------------------------------------------------------


def test_scan_universe_names_missing_column(spark, tmp_path):
    p = str(tmp_path / "u.csv")
    spark.createDataFrame([("a", "s", "n")], "id string, symbol string, name string").coalesce(1).write.option(
        "header", True
    ).csv(p)
    with pytest.raises(MissingColumnError, match="rank_on_2025_12_01"):
        scan_universe(spark, p)
    with pytest.raises(Exception):
        scan_universe(spark, str(tmp_path / "absent.csv"))


def test_scan_facts_rejects_history_layout(spark, tmp_path):
    p = str(tmp_path / "h.parquet")
    spark.createDataFrame([], schemas.HISTORY_FACTS).write.parquet(p)
    with pytest.raises(MissingColumnError, match="date"):
        scan_facts(spark, p)
    assert scan_facts(spark, str(tmp_path / "absent.parquet")).count() == 0


def test_gaps_become_queue_items(spark):
    from coinledger.operators.analytics import find_gaps

    coins = spark.createDataFrame([("a", "sa", "A"), ("a", "sa", "A"), ("b", "sb", "B")], "id string, symbol string, name string")
    stored = spark.createDataFrame([("a", "sa", "A", D, 1.0, 1.0, 1.0, None, None, None, None)], schemas.DAILY_FACTS)
    q = _queue(spark, [("b", "sb", "B", D + dt.timedelta(1), "queued", 1, "", None, None)])
    gaps = find_gaps(coins, stored, q, D, D + dt.timedelta(1))
    assert sorted((r.id, r.date) for r in gaps.collect()) == [("a", D + dt.timedelta(1)), ("b", D)]
    merged = queue.upsert_queue(q, queue.gap_items(gaps, coins.distinct(), NOW), NOW)
    assert merged.count() == 3
    assert find_gaps(coins, stored, merged, D, D + dt.timedelta(1)).count() == 0
