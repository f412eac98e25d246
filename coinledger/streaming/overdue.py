"""Alerts for coin-days that nothing has filled by the end of the day, each raised once.

Every coin-day is a small state machine. A daily attempt opens it; an attempt with
usable samples that lands before the deadline, the end of the day, fills it. A timer
at the deadline raises the alert if the day is open and not filled, also when the
coin sends nothing more. Settled days are remembered for ``REMEMBER_DAYS``, so that
attempts that land late raise nothing twice, and then forgotten; attempts that land
later than that are ignored.

A retry fills its run day and all days before it. Only those days matter whose
deadline is still ahead when it lands, so it goes to the days from its landing to
its run day: mostly one.

The clock is the landing time, and the landing folder must deliver files in that
order. How they are cut into batches makes no difference.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from coinledger.operators.responses import MAX_ATTEMPTS, classify_attempt_kind, landed_attempts, with_parsed_body
from coinledger.streaming.landed import landed_stream

REMEMBER_DAYS = 30
_DAY_MS = 86_400_000
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def coin_day_events(attempts: DataFrame) -> DataFrame:
    """What each attempt means for a coin-day: whether it opens it, came in time, and fills it."""
    ours = landed_attempts(attempts).where(F.col("job").isin("daily", "retry"))
    usable = classify_attempt_kind(F.col("http_status"), F.col("_j")) == "ok"
    judged = with_parsed_body(ours).select(
        "response_id", "landed_at", "id", "run_date",
        (F.col("job") == "daily").alias("opens"),
        (usable & F.col("attempt").between(1, MAX_ATTEMPTS)).alias("usable"),
    )
    # copies of an attempt share its landing time; a row exactly on the watermark counts as past it
    once = judged.withWatermark("landed_at", "1 millisecond").dropDuplicates(["response_id", "landed_at"])
    landed = F.to_date("landed_at")
    days = F.when(F.col("opens"), F.array("run_date")).when(landed <= F.col("run_date"), F.sequence(landed, F.col("run_date")))
    events = once.select("landed_at", "id", "opens", "usable", F.explode(days).alias("date"))
    in_time = F.to_date("landed_at") <= F.col("date")
    recent = F.date_diff(F.to_date("landed_at"), "date") <= REMEMBER_DAYS
    return events.where(recent).select("landed_at", "id", F.unix_date("date").alias("day"), "opens", in_time.alias("in_time"), (in_time & F.col("usable")).alias("fills"))


class CoinDay(StatefulProcessor):
    """The state of one coin-day: whether it is open, filled or alerted, and the attempts in time."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("coin_day", "open boolean, settled boolean, attempts bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        is_open, settled, attempts = self.state.get() or (False, False, 0)
        for row in rows:
            is_open, settled, attempts = is_open or row.opens, settled or row.fills, attempts + row.in_time
        self.state.update((is_open, settled, attempts))
        deadline = (key[1] + 1) * _DAY_MS
        if is_open and not settled:
            self.handle.registerTimer(deadline)
        self.handle.registerTimer(deadline + REMEMBER_DAYS * _DAY_MS)
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if expiredTimerInfo.getExpiryTimeInMs() > (key[1] + 1) * _DAY_MS:
            self.state.clear()
            return
        is_open, settled, attempts = self.state.get() or (False, False, 0)
        if is_open and not settled:
            self.state.update((True, True, attempts))
            yield Row(id=key[0], day=key[1], failed_attempts=attempts)

    def close(self) -> None:
        pass


def overdue_alerts(attempts: DataFrame) -> DataFrame:
    """One row per coin-day that was open and not filled at its deadline."""
    grouped = coin_day_events(attempts).groupBy("id", "day")
    alerts = grouped.transformWithState(CoinDay(), "id string, day int, failed_attempts bigint", "Append", "EventTime")
    return alerts.select("id", F.date_from_unix_date("day").alias("date"), "failed_attempts")


class OverdueStream:
    """Runs over a landing folder and keeps the table of alerts under ``root``."""

    def __init__(self, root: str):
        self.alerts = os.path.join(root, "alerts")

    def run(self, spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> None:
        """Take in everything that has landed since the last run."""
        df = overdue_alerts(landed_stream(spark, landing_dir, files_per_trigger))
        sink = df.writeStream.format("parquet").outputMode("append").option("path", self.alerts)
        sink = sink.option("checkpointLocation", f"{self.alerts}_checkpoint").trigger(availableNow=True)
        before = spark.conf.get(_PROVIDER)
        spark.conf.set(_PROVIDER, _ROCKSDB)  # timers need it; a query keeps the setting it starts with
        try:
            query = sink.start()
        finally:
            spark.conf.set(_PROVIDER, before)
        query.awaitTermination()

    def published(self, spark: SparkSession) -> DataFrame:
        """The alerts raised so far."""
        return spark.read.parquet(self.alerts)
