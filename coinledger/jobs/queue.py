"""Jobs over the stored retry queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.jobs.context import RETRY_NOW, RETRY_RUN_DATE, RUN_SPAN, Tables
from coinledger.operators import facts, queue
from coinledger.plans.replay import replay_retry_runs
from coinledger.plans.retry import retry_requests, stored_keys_of
from coinledger.sources import normalize_queue


def load_queue_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored queue in typed form, with defaults for null attempts, error text and status."""
    return normalize_queue(Tables(spark, tables_dir).retry_queue)


def order_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin's queue items numbered in fill order."""
    q = queue.order_queue(Tables(spark, tables_dir).retry_queue)
    return q.select("id", "date", "first_seen_utc", "seq")


def satisfied_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue items whose fact row already exists."""
    t = Tables(spark, tables_dir)
    return queue.satisfied_items(t.retry_queue, stored_keys_of(t.daily_facts, t.retry_queue))


def dequeue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue items whose key is not stored yet."""
    t = Tables(spark, tables_dir)
    return queue.dequeue(t.retry_queue, stored_keys_of(t.daily_facts, t.retry_queue))


def pending_keys(spark: SparkSession, tables_dir: str, start: str = RUN_SPAN[0], end: str = RUN_SPAN[1]) -> DataFrame:
    """Universe coin-days of the span with no stored fact row."""
    t = Tables(spark, tables_dir)
    targets = queue.span_targets(t.universe.select("id").distinct(), start, end)
    return queue.pending_keys(targets, facts.existing_keys(t.daily_facts))


def plan_fetch_windows(spark: SparkSession, tables_dir: str, today: str = RETRY_RUN_DATE) -> DataFrame:
    """One fetch per coin with pending items: item count, oldest date, days of history."""
    t = Tables(spark, tables_dir)
    pending = queue.dequeue(t.retry_queue, stored_keys_of(t.daily_facts, t.retry_queue))
    return queue.plan_fetch_windows(pending, today)


def mark_failures(
    spark: SparkSession, tables_dir: str, run_date: str = RETRY_RUN_DATE, now: str = RETRY_NOW
) -> DataFrame:
    """Queue items of coins whose latest retry request failed, marked with one more attempt."""
    t = Tables(spark, tables_dir)
    reqs = retry_requests(t.chart_responses, run_date)
    failed = reqs.where(~F.col("ok")).select("id", "error")
    return queue.mark_failures(t.retry_queue, failed, now)


def queue_age_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status: item count, largest attempt count and oldest date."""
    return queue.queue_age_report(Tables(spark, tables_dir).retry_queue)


def queue_lifecycle_replay(
    spark: SparkSession, tables_dir: str, start: str = RUN_SPAN[0], end: str = RUN_SPAN[1]
) -> DataFrame:
    """The retry queue after replaying every retry run of the span in order from the stored state."""
    t = Tables(spark, tables_dir)
    return replay_retry_runs(t.retry_queue, t.daily_facts, t.chart_responses, start, end).queue


def queue_lifecycle_replay_facts(
    spark: SparkSession, tables_dir: str, start: str = RUN_SPAN[0], end: str = RUN_SPAN[1]
) -> DataFrame:
    """The fact rows filled while replaying every retry run of the span."""
    t = Tables(spark, tables_dir)
    return replay_retry_runs(t.retry_queue, t.daily_facts, t.chart_responses, start, end).new_facts
