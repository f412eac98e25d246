"""Retry-queue operators: the life cycle absent -> queued -> error* -> removed.

The queue is a state table keyed by ``(id, date)``; every step is a join or a
per-key aggregation on that key, so no step depends on the size of one coin's
backlog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.functions import date_lit, lookback_days, ts_lit

QUEUE_COLUMNS = [f.name for f in schemas.RETRY_QUEUE.fields]


def order_queue(queue: DataFrame) -> DataFrame:
    """Number each coin's items in fill order: oldest ``first_seen_utc`` first (nulls last), then date."""
    w = Window.partitionBy("id").orderBy(F.col("first_seen_utc").asc_nulls_last(), F.col("date").asc())
    return queue.withColumn("seq", F.row_number().over(w).cast("int"))


def satisfied_items(queue: DataFrame, keys: DataFrame) -> DataFrame:
    """Queue rows whose key is already stored (semi-join); they succeed without a fetch."""
    return queue.join(keys.select("id", "date"), ["id", "date"], "left_semi").select(*queue.columns)


def dequeue(queue: DataFrame, done: DataFrame) -> DataFrame:
    """Queue rows whose key is not in ``done`` (anti-join); repeats and values unchanged."""
    return queue.join(done.select("id", "date"), ["id", "date"], "left_anti").select(*queue.columns)


def pending_keys(targets: DataFrame, keys: DataFrame) -> DataFrame:
    """Targets ``(id, date)`` not yet stored; this is what makes re-runs safe."""
    return targets.join(keys.select("id", "date"), ["id", "date"], "left_anti").select(*targets.columns)


def span_targets(coins: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Every coin times every day of ``start..end`` (a generator per coin row, not a cross join)."""
    return coins.select("id", F.explode(F.sequence(date_lit(start), date_lit(end))).alias("date"))


def mark_failures(
    queue: DataFrame,
    failures: DataFrame,
    now: str | dt.datetime,
    by: tuple[str, ...] = ("id",),
) -> DataFrame:
    """Update join: rows matching a failure get ``attempts + 1`` (null as 0), status ``error``,
    the failure's text as ``last_error`` and ``last_attempt_utc = now``; ``first_seen_utc`` stays.

    ``failures`` holds the key columns ``by`` and ``error``; a coin-level fetch
    failure uses ``by=("id",)``, a per-item pick failure ``by=("id", "date")``.
    """
    f = failures.select(*by, F.col("error").alias("_err")).dropDuplicates(list(by)).withColumn("_hit", F.lit(True))
    j = queue.join(f, list(by), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(
        "id",
        "symbol",
        "name",
        "date",
        F.when(hit, F.lit("error")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.coalesce(F.col("attempts"), F.lit(0)) + 1).otherwise(F.col("attempts")).cast("int").alias("attempts"),
        F.when(hit, F.coalesce(F.col("_err"), F.lit(""))).otherwise(F.col("last_error")).alias("last_error"),
        "first_seen_utc",
        F.when(hit, ts_lit(now)).otherwise(F.col("last_attempt_utc")).alias("last_attempt_utc"),
    )


def new_items(failed: DataFrame, date: str | dt.date, now: str | dt.datetime) -> DataFrame:
    """Queue items for failed coins (``id, symbol, name, error``): queued once, first seen now."""
    t = ts_lit(now)
    return failed.select(
        "id",
        "symbol",
        "name",
        date_lit(date).alias("date"),
        F.lit("queued").alias("status"),
        F.lit(1).cast("int").alias("attempts"),
        F.coalesce(F.col("error"), F.lit("")).alias("last_error"),
        t.alias("first_seen_utc"),
        t.alias("last_attempt_utc"),
    )


def gap_items(gaps: DataFrame, labels: DataFrame, now: str | dt.datetime, reason: str = "never attempted") -> DataFrame:
    """Queue items for coin-days that were never stored nor queued (``gaps``: ``id, date``)."""
    t = ts_lit(now)
    return gaps.join(labels.select("id", "symbol", "name"), "id").select(
        "id",
        "symbol",
        "name",
        "date",
        F.lit("queued").alias("status"),
        F.lit(1).cast("int").alias("attempts"),
        F.lit(reason).alias("last_error"),
        t.alias("first_seen_utc"),
        t.alias("last_attempt_utc"),
    )


def upsert_queue(queue: DataFrame, items: DataFrame, now: str | dt.datetime) -> DataFrame:
    """Merge new items into the queue; no items leave it unchanged, repeats included.

    With items the whole queue comes out with one row per key: the row with the
    latest ``last_attempt_utc`` (a null ranks above any value). On a tie a new
    item wins, then the later ``first_seen_utc``, nulls last. Every null
    ``first_seen_utc`` becomes ``now``.
    """
    q = queue.select(*QUEUE_COLUMNS)
    if items.isEmpty():
        return q
    both = q.withColumn("_new", F.lit(False)).unionByName(items.select(*QUEUE_COLUMNS, F.lit(True).alias("_new")))
    rest = [c for c in QUEUE_COLUMNS if c not in ("id", "date")]
    last, first = F.col("last_attempt_utc"), F.col("first_seen_utc")
    # the other columns only make the choice between equally good rows a fixed one
    order = F.struct(last.isNull(), last, "_new", first.isNotNull(), first, *(c for c in rest if not c.endswith("_utc")))
    merged = both.groupBy("id", "date").agg(F.max_by(F.struct(*rest), order).alias("_w")).select("id", "date", "_w.*")
    return merged.withColumn("first_seen_utc", F.coalesce("first_seen_utc", ts_lit(now))).select(*QUEUE_COLUMNS)


def plan_fetch_windows(pending: DataFrame, today: str | dt.date, buffer: int = 2, cap: int = 90) -> DataFrame:
    """One request per coin with pending items: item count, oldest date and days of history to ask for."""
    g = pending.groupBy("id").agg(F.count(F.lit(1)).alias("items"), F.min("date").alias("oldest_date"))
    return g.withColumn("days", lookback_days(date_lit(today), F.col("oldest_date"), buffer=buffer, cap=cap))


def queue_age_report(queue: DataFrame) -> DataFrame:
    """Per status (null its own group): items, largest attempt count and oldest date."""
    return queue.groupBy("status").agg(
        F.count(F.lit(1)).alias("items"),
        F.max("attempts").cast("int").alias("max_attempts"),
        F.min("date").alias("oldest_date"),
    )
