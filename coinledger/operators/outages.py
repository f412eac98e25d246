"""Periods in which every request failed, and what later responses recovered of them.

An outage is found without putting all attempts in one order: windows run within
an hour, and a table of one row an hour carries the last success before it and the
first one after it. Joining points to periods goes by time bins: a long period is
split over all its bins, so the join stays an equi-join, checked exactly afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinledger.functions import hour_start, is_success_status, utc_date_of_ts
from coinledger.operators.responses import distinct_attempts

OUTAGE_MINUTES = 20


def _success_beyond_each_hour(attempts: DataFrame) -> DataFrame:
    """Per hour with attempts: the last success before it, the first one after it, and the last request of all."""
    hours = attempts.groupBy("hour").agg(F.min("ok_at").alias("first"), F.max("ok_at").alias("last"), F.max("requested_at").alias("end"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return hours.select(
        "hour",
        F.max("last").over(earlier).alias("ok_before"),
        F.min("first").over(later).alias("ok_after"),
        F.max("end").over(Window.partitionBy(F.lit(1))).alias("last_request"),
    )


def outages(raw: DataFrame, minutes: int = OUTAGE_MINUTES) -> DataFrame:
    """Unbroken series of failing instants over all coins: started_at, ended_at, attempts and coins.

    An instant fails if no attempt at it succeeds. An outage ends with the next
    success or, without one, with the last request; shorter ones than ``minutes``
    are left out.
    """
    a = distinct_attempts(raw, ["response_id", "id", "requested_at", "http_status"]).withColumn("hour", hour_start("requested_at"))
    a = a.withColumn("ok_at", F.when(is_success_status(), F.col("requested_at")))
    so_far = Window.partitionBy("hour").orderBy("requested_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = Window.partitionBy("hour").orderBy(F.col("requested_at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    near = a.withColumn("_before", F.max("ok_at").over(so_far)).withColumn("_after", F.min("ok_at").over(from_here))
    failing = near.where(F.col("_before").isNull() | (F.col("_before") < F.col("requested_at"))).join(_success_beyond_each_hour(a), "hour")
    between = failing.groupBy(F.coalesce("_before", "ok_before").alias("_from"), F.coalesce("_after", "ok_after").alias("_to")).agg(
        F.min("requested_at").alias("started_at"),
        F.max("last_request").alias("_last"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("id").alias("coins"),
    )
    found = between.select("started_at", F.coalesce("_to", "_last").alias("ended_at"), "attempts", "coins")
    return found.where(F.unix_micros("ended_at") - F.unix_micros("started_at") >= minutes * 60_000_000)


def _bin(at: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(at) / (seconds * 1_000_000)).cast("long")


def inside_periods(points: DataFrame, at: str, periods: DataFrame, start: str, end: str, bin_seconds: int = 3600) -> DataFrame:
    """Every point with each period that holds it: ``start <= at < end``. Column names must not clash."""
    bins = F.sequence(_bin(F.col(start), bin_seconds), _bin(F.col(end), bin_seconds))
    split = periods.where(F.col(start) < F.col(end)).withColumn("_bin", F.explode(bins))
    met = points.withColumn("_bin", _bin(F.col(at), bin_seconds)).join(split, "_bin")
    return met.where((F.col(at) >= F.col(start)) & (F.col(at) < F.col(end))).drop("_bin")


def with_recovered_samples(periods: DataFrame, samples: DataFrame) -> DataFrame:
    """Outages with the samples, and distinct coins and days among them, that other responses give for their time."""
    held = inside_periods(samples.select("id", "timestamp_utc"), "timestamp_utc", periods.select("started_at", "ended_at"), "started_at", "ended_at")
    by_coin_day = held.groupBy("started_at", "id", utc_date_of_ts("timestamp_utc").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    found = by_coin_day.groupBy("started_at").agg(F.sum("n").alias("samples"), F.count(F.lit(1)).alias("coin_days"))
    return periods.join(found, "started_at", "left").na.fill(0, ["samples", "coin_days"])
