"""The whole fact table rebuilt from landed responses alone, as the loads and retries of a span would have left it.

A coin-day comes from the first daily pass that succeeded on its day, else from
the coin's earliest successful retry sent for that day or a later one. Nothing is
replayed run by run: the retry that fills a day is a running minimum over the
coin's run days, and a base price counts for a return only if its request was
already answered. Windows per coin are bounded by the length of the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.functions import date_lit, nan_to_null, pct_return
from coinledger.operators.facts import project_daily
from coinledger.operators.responses import latest_request, parse_once, resolve_requests
from coinledger.operators.series import nearest_to_midnight
from coinledger.plans.daily import coin_labels
from coinledger.session import materialize
from coinledger.sinks.writers import append_facts, write_queue

RUN_HOUR_SECONDS = 6 * 3600


def _returns_known_then(rows: DataFrame) -> DataFrame:
    """1, 7 and 30-day returns against rows whose request was answered no later than the row's own (``answered_at``)."""
    out = rows.withColumn("_d", F.unix_date("date")).withColumn("_b", F.struct(nan_to_null("current_price").alias("p"), "answered_at"))
    for n, name in zip(schemas.HORIZONS, schemas.RETURN_COLUMNS, strict=True):
        base = F.max("_b").over(Window.partitionBy("id").orderBy("_d").rangeBetween(-n, -n))
        out = out.withColumn(name, pct_return(nan_to_null("current_price"), F.when(base.answered_at <= F.col("answered_at"), base.p)))
    return out.drop("_d", "_b")


def rebuild_facts(universe: DataFrame, responses: DataFrame, start: str | dt.date, end: str | dt.date) -> tuple[DataFrame, DataFrame]:
    """Fact rows of every universe coin and day of ``start..end`` that some request filled, and queue items for the others.

    Each row is stamped with the time of the request that filled it.
    """
    lo, hi = date_lit(start), date_lit(end)
    daily, retry = F.col("job") == "daily", F.col("job") == "retry"
    raw = responses.where((daily & F.col("run_date").between(lo, hi)) | (retry & (F.col("run_date") >= lo)))
    requests, decoded = parse_once(resolve_requests(raw))
    request = F.struct("requested_at", "request_id")
    loads = latest_request(requests.where(daily & F.col("pass_no").isin(1, 2)), ["id", "run_date", "pass_no"]).where("usable")
    loads = loads.groupBy("id", F.col("run_date").alias("date")).agg(F.min_by(request, "pass_no").alias("load"))
    retries = requests.where(retry & F.col("usable")).groupBy("id", F.col("run_date").alias("date")).agg(F.min(request).alias("retry"))

    days = coin_labels(universe).select("*", F.explode(F.sequence(lo, hi)).alias("date")).join(loads, ["id", "date"], "left")
    both = days.withColumn("is_day", F.lit(True)).unionByName(retries, allowMissingColumns=True)
    # from the latest day down, peers included: the retries of this run day and of all later ones
    later = Window.partitionBy("id").orderBy(F.col("date").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    chosen = both.withColumn("request", F.coalesce("load", F.min("retry").over(later))).where("is_day")
    chosen = materialize(chosen.select("id", "symbol", "name", "date", "request.request_id", F.col("request.requested_at").alias("answered_at")))

    filled = chosen.where(F.col("request_id").isNotNull())
    samples = decoded.join(filled.select("request_id"), "request_id", "left_semi")
    picks = nearest_to_midnight(
        samples.select(F.col("request_id").alias("id"), "timestamp_ms", "price", "market_cap", "total_volume"),
        filled.withColumnRenamed("id", "coin").withColumnRenamed("request_id", "id"),
    )
    rows = picks.drop("id").withColumnsRenamed({"coin": "id", "price": "current_price"})
    facts = project_daily(_returns_known_then(rows), F.col("answered_at"))

    run = F.timestamp_seconds(F.unix_date("date").cast("long") * 86400 + RUN_HOUR_SECONDS)
    items = chosen.where(F.col("request_id").isNull()).select(
        "id",
        "symbol",
        "name",
        "date",
        F.lit("queued").alias("status"),
        F.lit(1).alias("attempts"),
        F.lit("no request filled this day").alias("last_error"),
        run.alias("first_seen_utc"),
        run.alias("last_attempt_utc"),
    )
    return facts, items


def store_rebuilt_facts(
    universe: DataFrame, responses: DataFrame, facts_path: str, queue_path: str, start: str | dt.date, end: str | dt.date
) -> int:
    """Write the rebuilt facts to the new table ``facts_path``, then the days never filled as a queue. Returns the facts added.

    After a stop, run it again with the same ``facts_path``: no key is written twice.
    """
    facts, items = rebuild_facts(universe, responses, start, end)
    added = append_facts(universe.sparkSession, facts, facts_path)
    write_queue(items, queue_path)
    return added
