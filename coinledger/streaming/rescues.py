"""Whether the second pass of a daily load rescued what the first pass had missed, as a stream.

Two streams run one after the other:

1. Attempts become requests: those of one request, at most ``GAP_HOURS`` apart, are
   a session. It is published once a watermark says that no attempt in time
   (``LATEST_DAYS``) can join it.
2. Failed first passes meet the second passes of the same coin and day that started
   up to ``WITHIN_HOURS`` later, in a join of both sides' state. The time range lets
   Spark forget requests that can match no more, and publishes a first pass that
   found none; of several matches the earliest counts.

The landing folder must deliver files in the order in which their attempts landed.
How they are cut into batches makes no difference. Both tables are written by
Spark's file sink, each batch once, so a stopped run goes on where it was.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.functions import is_success_status
from coinledger.operators.responses import MAX_ATTEMPTS, classify_attempt_kind, landed_attempts, with_parsed_body
from coinledger.streaming.landed import landed_stream
from coinledger.streaming.outcomes import move_clock

LATEST_DAYS = 7
GAP_HOURS = 6
WITHIN_HOURS = 6
_REQUESTS = "start timestamp, request_id bigint, id string, run_date date, pass_no int, ok boolean"


def finished_requests(attempts: DataFrame) -> DataFrame:
    """One row per daily request, with its start and whether it gave samples; rows without a request only move the clock."""
    in_time = F.unix_micros("landed_at") - F.unix_micros("requested_at") <= LATEST_DAYS * 86_400_000_000
    daily = landed_attempts(attempts).where(in_time & ((F.col("job") == "daily") | F.col("request_id").isNull()))
    judged = with_parsed_body(daily).select(
        "requested_at", "request_id", "id", "run_date", "pass_no", "attempt",
        (classify_attempt_kind(F.col("http_status"), F.col("_j")) == "ok").alias("usable"),
        (is_success_status("http_status") & F.col("attempt").between(1, MAX_ATTEMPTS)).alias("answered"),
    )
    # a row exactly on the watermark counts as past it, hence the second more
    timed = judged.withWatermark("requested_at", f"{LATEST_DAYS * 86_400 + 1} seconds")
    requests = timed.groupBy("request_id", F.session_window("requested_at", f"{GAP_HOURS} hours").alias("w")).agg(
        *[F.min(c).alias(c) for c in ("id", "run_date", "pass_no")],
        F.expr("coalesce(min_by(usable, attempt) FILTER (WHERE answered), false)").alias("ok"),
    )
    start = F.col("w.start")
    # a row that only moves the clock must reach the join's: there, rows without a coin or day would be left out first
    coin, day = F.coalesce("id", F.lit("")).alias("id"), F.coalesce("run_date", F.to_date(start)).alias("run_date")
    return requests.select(start.alias("start"), "request_id", coin, day, "pass_no", "ok")


def second_pass_rescues(requests: DataFrame) -> DataFrame:
    """Each failed first pass with the second pass that followed it, if any."""
    # a session is published up to a gap after each of its attempts
    timed = requests.withWatermark("start", f"{GAP_HOURS * MAX_ATTEMPTS} hours")
    # conditions that name the event time stay behind the watermark, which thus sees all rows
    first = timed.where("CASE WHEN start IS NOT NULL THEN pass_no = 1 AND NOT ok END").drop("pass_no", "ok").alias("a")
    second = timed.where("CASE WHEN start IS NOT NULL THEN pass_no = 2 END").alias("b")
    later = F.expr(f"a.id = b.id AND a.run_date = b.run_date AND b.start > a.start AND b.start <= a.start + INTERVAL {WITHIN_HOURS} HOURS")
    match = F.when(F.col("b.request_id").isNotNull(), F.struct("b.start", "b.request_id", "b.ok"))
    pairs = first.join(second, later, "left_outer").select("a.*", match.alias("match"))
    found = pairs.groupBy("start", "request_id", "id", "run_date").agg(F.min("match").alias("match"))
    waited = F.floor((F.unix_micros("match.start") - F.unix_micros("start")) / 1_000_000)
    return found.select(
        "request_id", "id", "run_date",
        F.col("match.request_id").alias("second_request_id"),
        F.coalesce("match.ok", F.lit(False)).alias("rescued"),
        waited.alias("wait_seconds"),
    )


class RescueStream:
    """Runs over a landing folder and keeps the tables of requests and of rescues under ``root``."""

    def __init__(self, root: str):
        self.requests, self.rescues, self.clock = (os.path.join(root, name) for name in ("requests", "rescues", "clock"))

    def run(self, spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> None:
        """Take in everything that has landed since the last run."""
        move_clock(spark, self.clock)
        attempts = landed_stream(spark, landing_dir, files_per_trigger).unionByName(landed_stream(spark, self.clock))
        self._append(finished_requests(attempts), self.requests)
        self._append(second_pass_rescues(spark.readStream.schema(_REQUESTS).parquet(self.requests)), self.rescues)

    def _append(self, df: DataFrame, path: str) -> None:
        sink = df.writeStream.format("parquet").outputMode("append").option("path", path)
        sink.option("checkpointLocation", f"{path}_checkpoint").trigger(availableNow=True).start().awaitTermination()

    def close(self, spark: SparkSession, landing_dir: str, last_request: dt.datetime) -> None:
        """Publish all first passes up to ``last_request``, for which nothing more is expected."""
        # the first time passes through the table of requests and moves the clock of the join
        beyond = dt.timedelta(days=2 * LATEST_DAYS)
        move_clock(spark, self.clock, last_request + beyond, last_request + 2 * beyond)
        self.run(spark, landing_dir)

    def published(self, spark: SparkSession) -> DataFrame:
        """The first passes settled so far."""
        return spark.read.parquet(self.rescues)
