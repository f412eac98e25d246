"""Operators on irregular per-coin price series.

A coin may hold a large share of all samples (one flagship coin is polled
every few minutes). None of these operators put a coin's raw samples into one
task: they first reduce samples per ``(id, UTC day)`` with partial
aggregation, and only the compact per-day table, whose size per coin is
bounded by the calendar, is ordered per coin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinledger.functions import MS_PER_DAY, epoch_ms_to_utc, hour_start, utc_date_of_ms, utc_day_number

_VALUES = ("price", "market_cap", "total_volume")


def day_edges(samples: DataFrame, values: tuple[str, ...] = _VALUES) -> DataFrame:
    """Per ``(id, UTC day number b)``, the earliest and latest sample with their values.

    A hash aggregation with map-side combine; at most one row per coin and day leaves a task.
    """
    s = samples.withColumn("b", utc_day_number("timestamp_ms"))
    aggs = [F.min("timestamp_ms").alias("first_ms"), F.max("timestamp_ms").alias("last_ms")]
    for v in values:
        aggs.append(F.min_by(v, "timestamp_ms").alias(f"first_{v}"))
        aggs.append(F.max_by(v, "timestamp_ms").alias(f"last_{v}"))
    return s.groupBy("id", "b").agg(*aggs)


def nearest_to_midnight(
    samples: DataFrame,
    targets: DataFrame,
    max_distance_ms: int | None = None,
    values: tuple[str, ...] = _VALUES,
) -> DataFrame:
    """``nearest_edge`` over samples: one row per ``(id, timestamp_ms)`` with the ``values`` columns."""
    return nearest_edge(day_edges(samples, values), targets, max_distance_ms, values)


def nearest_edge(
    edges: DataFrame,
    targets: DataFrame,
    max_distance_ms: int | None = None,
    values: tuple[str, ...] = _VALUES,
) -> DataFrame:
    """For each target ``(id, date)``, the one sample nearest that date's 00:00 UTC, either side.

    ``edges`` comes from ``day_edges``; ``targets`` has ``id, date`` and any columns to carry along.
    The earlier sample wins a tie, all ``values`` columns come from the picked
    sample (a null stays null), and distance is unlimited unless ``max_distance_ms`` is
    given. Targets without any sample (or none within the limit) get a null
    ``sample_ms``.

    Plan: targets are unioned into the per-day edge table and ordered by
    ``(day, kind)`` within each coin; ``lag``/``lead`` with IGNORE NULLS fetch
    the last sample of an earlier day and the first sample of the same or a
    later day. One shuffle, one sort, and no frame that runs to the end of a
    partition.
    """
    prev_s = F.struct(F.col("last_ms").alias("ms"), *[F.col(f"last_{v}").alias(v) for v in values])
    next_s = F.struct(F.col("first_ms").alias("ms"), *[F.col(f"first_{v}").alias(v) for v in values])
    edge_rows = edges.select("id", "b", F.lit(1).alias("_kind"), prev_s.alias("_prev"), next_s.alias("_next"))
    carry = [c for c in targets.columns if c not in ("id", "date")]
    tgt = targets.select(
        "id",
        F.unix_date("date").alias("b"),
        F.lit(0).alias("_kind"),
        "date",
        *carry,
    )
    u = tgt.unionByName(edge_rows, allowMissingColumns=True)
    w = Window.partitionBy("id").orderBy("b", "_kind")
    picked = u.select(
        "*",
        F.expr("lag(_prev) IGNORE NULLS").over(w).alias("_p"),
        F.expr("lead(_next) IGNORE NULLS").over(w).alias("_n"),
    ).where(F.col("_kind") == 0)
    m = F.col("b").cast("long") * F.lit(MS_PER_DAY)
    dp = m - F.col("_p.ms")
    dn = F.col("_n.ms") - m
    use_prev = F.col("_n").isNull() | (F.col("_p").isNotNull() & (dp <= dn))
    pick = F.when(use_prev, F.col("_p")).otherwise(F.col("_n"))
    out = picked.withColumn("_pick", pick).withColumn("_dist", F.abs(F.col("_pick.ms") - m))
    if max_distance_ms is not None:
        out = out.withColumn("_pick", F.when(F.col("_dist") <= max_distance_ms, F.col("_pick"))).withColumn(
            "_dist", F.when(F.col("_pick").isNotNull(), F.col("_dist"))
        )
    return out.select(
        "id",
        "date",
        *carry,
        F.col("_pick.ms").alias("sample_ms"),
        F.col("_dist").alias("distance_ms"),
        *[F.col(f"_pick.{v}").alias(v) for v in values],
    )


def sort_series(samples: DataFrame) -> DataFrame:
    """Number each coin's samples 1, 2, ... in time order (``seq``).

    A global per-coin rank computed without sending a coin to one task: rows are
    counted per ``(id, day)``, a running sum over the compact per-day counts
    gives each day's offset, and the rank within a day is added to it.
    """
    s = samples.withColumn("_b", utc_day_number("timestamp_ms"))
    counts = s.groupBy("id", "_b").agg(F.count(F.lit(1)).alias("_n"))
    wo = Window.partitionBy("id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("id", "_b", F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_off"))
    wd = Window.partitionBy("id", "_b").orderBy("timestamp_ms")
    ranked = s.join(offsets, ["id", "_b"]).withColumn(
        "seq", (F.col("_off") + F.row_number().over(wd)).cast("long")
    )
    return ranked.drop("_b", "_off")


def hourly_bars(samples: DataFrame) -> DataFrame:
    """Hourly OHLC bars per coin from samples with a price: open/close from the earliest/latest sample."""
    s = samples.where(F.col("price").isNotNull()).withColumn("hour", hour_start(epoch_ms_to_utc("timestamp_ms")))
    return s.groupBy("id", "hour").agg(
        F.min_by("price", "timestamp_ms").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "timestamp_ms").alias("close"),
        F.count(F.lit(1)).alias("n"),
    )


def sample_density(samples: DataFrame) -> DataFrame:
    """Per coin and UTC day: distinct sample count and first/last sample time."""
    s = samples.withColumn("date", utc_date_of_ms("timestamp_ms"))
    return s.groupBy("id", "date").agg(
        F.count_distinct("timestamp_ms").alias("n"),
        F.min("timestamp_ms").alias("first_ms"),
        F.max("timestamp_ms").alias("last_ms"),
    )
