"""A store of facts and queue snapshots that loads run against, one after the other.

The store is a folder: ``facts`` (append-only, by day), ``queues`` (one snapshot for
each run) and ``queue_log``, which names the complete ones. A snapshot enters the
log after it is written, so an unfinished one is never read, and no run has to be
told where the queue lies.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.functions import ts_lit
from coinledger.plans.daily import daily_update
from coinledger.plans.retry import retry_drain
from coinledger.plans.stored import store_daily_update, store_retry_drain
from coinledger.sources.tables import empty_frame


class Store:
    """Facts and retry queue under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.facts = f"{root}/facts"
        self.log = f"{root}/queue_log"

    def queue(self) -> DataFrame:
        """The latest complete queue; an empty one before the first run."""
        try:
            latest = self.spark.read.parquet(self.log).orderBy(F.col("run_at").desc(), F.col("logged_at").desc()).first()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return empty_frame(self.spark, schemas.RETRY_QUEUE)
        return self.spark.read.schema(schemas.RETRY_QUEUE).parquet(f"{self.root}/queues/{latest.name}/queue")

    def _new_run(self) -> str:
        return uuid.uuid4().hex

    def _finish(self, name: str, now: str | dt.datetime) -> None:
        entry = self.spark.range(1).select(F.lit(name).alias("name"), ts_lit(now).alias("run_at"), F.current_timestamp().alias("logged_at"))
        entry.write.mode("append").parquet(self.log)

    def daily(self, universe: DataFrame, responses: DataFrame, run_date: str | dt.date, now: str | dt.datetime) -> int:
        """Run one daily load. Returns the facts added; run again after a stop, it adds what is missing."""
        name = self._new_run()
        added = store_daily_update(universe, responses, self.queue(), self.facts, f"{self.root}/queues/{name}", run_date, now)
        self._finish(name, now)
        return added

    def retry(self, responses: DataFrame, run_date: str | dt.date, now: str | dt.datetime) -> int:
        """Drain the queue once. Returns the facts added."""
        name = self._new_run()
        added = store_retry_drain(self.queue(), responses, self.facts, f"{self.root}/queues/{name}", run_date, now)
        self._finish(name, now)
        return added


def daily_then_retry(
    universe: DataFrame, facts: DataFrame, queue: DataFrame, responses: DataFrame, run_date: str | dt.date, load_at: str | dt.datetime, retry_at: str | dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """The fact rows that a day's load and the retry after it add (``run`` tells which), and the queue they leave.

    The retry sees this morning's rows as stored keys and base prices, and this morning's failures as queued.
    """
    load = daily_update(universe, facts, responses, run_date, load_at)
    drain = retry_drain(load.queue_after(queue, load_at), facts.unionByName(load.new_facts), responses, run_date, retry_at)
    added = load.new_facts.select(F.lit("daily").alias("run"), "*").unionByName(drain.new_facts.select(F.lit("retry").alias("run"), "*"))
    return added, drain.queue
