"""Hourly API health as final figures: each hour is published once, when nothing in time can still change it.

Attempts are counted by the hour of their request. One that lands more than
``LATEST_HOURS`` after its request is too late: it goes to a table of its own and
changes no hour, whether that is still open or not. A watermark of the same length
on the request time tells when an hour is complete; its row is then appended and
its state forgotten, as are the ids that keep landing copies from counting twice.

The landing folder must deliver files in the order in which their attempts landed.
How they are cut into batches makes no difference, and a stopped stream goes on
where it was: both tables are written by Spark's file sink, each batch once.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.functions import is_success_status, ts_lit
from coinledger.streaming.landed import landed_stream

LATEST_HOURS = 48
_SECONDS = LATEST_HOURS * 3600


def _too_late() -> Column:
    return F.unix_micros("landed_at") - F.unix_micros("requested_at") > _SECONDS * 1_000_000


def hourly_outcomes(attempts: DataFrame) -> DataFrame:
    """Counts per hour of request over a stream (or table) of attempts; rows without an id only move the clock."""
    status = F.col("http_status")
    # a row exactly on the watermark counts as past it, hence the second more
    timed = attempts.where(~_too_late()).select("response_id", "requested_at", "http_status").withWatermark("requested_at", f"{_SECONDS + 1} seconds")
    counted = timed.dropDuplicates(["response_id", "requested_at"]).groupBy(F.window("requested_at", "1 hour").alias("w")).agg(
        F.count("response_id").alias("attempts"),
        F.count(F.when(is_success_status(), F.lit(1))).alias("ok"),
        F.count(F.when(status == 429, F.lit(1))).alias("rate_limited"),
        F.count(F.when(F.col("response_id").isNotNull() & status.isNull(), F.lit(1))).alias("transport"),
    )
    other = F.col("attempts") - F.col("ok") - F.col("rate_limited") - F.col("transport")
    return counted.where("attempts > 0").select(F.col("w.start").alias("hour"), "attempts", "ok", "rate_limited", "transport", other.alias("other"))


def late_attempts(attempts: DataFrame) -> DataFrame:
    """Attempts that landed too late to count, once each, without their bodies."""
    timed = attempts.where(_too_late()).drop("body").withWatermark("landed_at", f"{_SECONDS} seconds")
    return timed.dropDuplicates(["response_id", "landed_at"])


def move_clock(spark: SparkSession, path: str, *times: dt.datetime) -> None:
    """Add rows without an id that move the clock; without a time, only make sure that the folder exists."""
    empty = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.CHART_RESPONSES.fields])
    if not times:
        empty.limit(0).write.mode("append").parquet(path)
    for at in times:
        empty.withColumns({name: ts_lit(at) for name in ("requested_at", "landed_at")}).write.mode("append").parquet(path)


class HourlyOutcomeStream:
    """Runs over a landing folder and keeps the table of hours and that of late attempts under ``root``."""

    def __init__(self, root: str):
        self.root = root
        self.hours = os.path.join(root, "hours")
        self.late = os.path.join(root, "late")
        self.clock = os.path.join(root, "clock")

    def run(self, spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> None:
        """Take in everything that has landed since the last run."""
        move_clock(spark, self.clock)
        landed = landed_stream(spark, landing_dir, files_per_trigger)
        timed = landed.unionByName(landed_stream(spark, self.clock))
        for df, path in ((hourly_outcomes(timed), self.hours), (late_attempts(landed), self.late)):
            sink = df.writeStream.format("parquet").outputMode("append").option("path", path)
            sink.option("checkpointLocation", f"{path}_checkpoint").trigger(availableNow=True).start().awaitTermination()

    def close(self, spark: SparkSession, landing_dir: str, last_request: dt.datetime) -> None:
        """Publish all hours up to ``last_request``, for which nothing more is expected."""
        move_clock(spark, self.clock, last_request + dt.timedelta(seconds=_SECONDS + 3602))
        self.run(spark, landing_dir)

    def published(self, spark: SparkSession) -> DataFrame:
        """The hours published so far."""
        return spark.read.parquet(self.hours)
