"""Jobs of the daily load, the retry drain and the midnight price grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinledger.jobs.context import DAILY_NOW, DAILY_RUN_DATE, RETRY_NOW, RETRY_RUN_DATE, RUN_SPAN, Tables
from coinledger.operators import responses
from coinledger.plans import daily, grid, operating_day, rebuild, retry
from coinledger.sinks import facts_after_append


def _daily(spark: SparkSession, tables_dir: str, run_date: str, now: str) -> daily.DailyRun:
    t = Tables(spark, tables_dir)
    return daily.daily_update(t.universe, t.daily_facts, t.chart_responses, run_date, now)


def daily_update(spark: SparkSession, tables_dir: str, run_date: str = DAILY_RUN_DATE, now: str = DAILY_NOW) -> DataFrame:
    """New fact rows of one daily load: the midnight sample of each coin not yet stored, with returns."""
    return _daily(spark, tables_dir, run_date, now).new_facts


def daily_status_log(
    spark: SparkSession, tables_dir: str, run_date: str = DAILY_RUN_DATE, now: str = DAILY_NOW
) -> DataFrame:
    """Per coin and pass: the status of one daily load."""
    return _daily(spark, tables_dir, run_date, now).status_log


def daily_run_health(
    spark: SparkSession, tables_dir: str, run_date: str = DAILY_RUN_DATE, now: str = DAILY_NOW
) -> DataFrame:
    """Whether one daily load achieved anything, with coin and failure counts."""
    return _daily(spark, tables_dir, run_date, now).health


def failures_to_queue(
    spark: SparkSession, tables_dir: str, run_date: str = DAILY_RUN_DATE, now: str = DAILY_NOW
) -> DataFrame:
    """Coins that failed both passes of one daily load, as new queue items."""
    return _daily(spark, tables_dir, run_date, now).queue_items


def daily_queue_upsert(
    spark: SparkSession, tables_dir: str, run_date: str = DAILY_RUN_DATE, now: str = DAILY_NOW
) -> DataFrame:
    """The retry queue after one daily load has upserted its final failures."""
    t = Tables(spark, tables_dir)
    return _daily(spark, tables_dir, run_date, now).queue_after(t.retry_queue, now)


def second_pass_merge(spark: SparkSession, tables_dir: str, run_date: str = DAILY_RUN_DATE) -> DataFrame:
    """Final per-coin outcome of the two daily passes."""
    return daily.second_pass_merge(Tables(spark, tables_dir).chart_responses, run_date)


def append_facts_idempotent(
    spark: SparkSession, tables_dir: str, run_date: str = DAILY_RUN_DATE, now: str = DAILY_NOW
) -> DataFrame:
    """The fact table after appending one daily load: stored rows unchanged plus unseen keys."""
    t = Tables(spark, tables_dir)
    new = _daily(spark, tables_dir, run_date, now).new_facts
    return facts_after_append(t.daily_facts, new)


def midnight_price_grid(spark: SparkSession, tables_dir: str, start: str = RUN_SPAN[0], end: str = RUN_SPAN[1]) -> DataFrame:
    """Per universe coin and day of the span: the sample nearest midnight and calendar returns."""
    t = Tables(spark, tables_dir)
    samples = responses.aligned_samples(t.chart_responses)
    return grid.midnight_price_grid(samples, t.universe, start, end)


def _retry(spark: SparkSession, tables_dir: str, run_date: str, now: str) -> retry.RetryRun:
    t = Tables(spark, tables_dir)
    return retry.retry_drain(t.retry_queue, t.daily_facts, t.chart_responses, run_date, now)


def retry_queue_drain(
    spark: SparkSession, tables_dir: str, run_date: str = RETRY_RUN_DATE, now: str = RETRY_NOW
) -> DataFrame:
    """Fact rows filled by one retry run."""
    return _retry(spark, tables_dir, run_date, now).new_facts


def retry_queue_after_run(
    spark: SparkSession, tables_dir: str, run_date: str = RETRY_RUN_DATE, now: str = RETRY_NOW
) -> DataFrame:
    """The retry queue after one run: satisfied and filled items gone, failures marked."""
    return _retry(spark, tables_dir, run_date, now).queue


def retry_run_summary(
    spark: SparkSession, tables_dir: str, run_date: str = RETRY_RUN_DATE, now: str = RETRY_NOW
) -> DataFrame:
    """Items removed, items remaining and failures of one retry run."""
    return _retry(spark, tables_dir, run_date, now).summary


def ordered_fill_returns(
    spark: SparkSession, tables_dir: str, run_date: str = RETRY_RUN_DATE, now: str = RETRY_NOW
) -> DataFrame:
    """Returns of rows filled by one retry run, bases counted only if stored or filled earlier."""
    f = _retry(spark, tables_dir, run_date, now).new_facts
    return f.select(
        "id",
        "date",
        "price_change_percentage_24h_in_currency",
        "price_change_percentage_7d_in_currency",
        "price_change_percentage_30d_in_currency",
    )


def daily_updates_span(spark: SparkSession, tables_dir: str, start: str = RUN_SPAN[0], end: str = RUN_SPAN[1]) -> DataFrame:
    """All fact rows that the daily loads of a span add when run day by day."""
    t = Tables(spark, tables_dir)
    return daily.daily_updates(t.universe, t.daily_facts, t.chart_responses, start, end)[0]


def rebuild_fact_table(spark: SparkSession, tables_dir: str, start: str = RUN_SPAN[0], end: str = RUN_SPAN[1]) -> DataFrame:
    """The fact table of a span, rebuilt from landed daily and retry responses alone."""
    t = Tables(spark, tables_dir)
    return rebuild.rebuild_facts(t.universe, t.chart_responses, start, end)[0]


def daily_then_retry(
    spark: SparkSession, tables_dir: str, run_date: str = RETRY_RUN_DATE, load_at: str = "2026-01-25T06:00:00Z", retry_at: str = RETRY_NOW
) -> DataFrame:
    """All fact rows that one operating day adds: the daily load's, then those of the retry run on what it left."""
    t = Tables(spark, tables_dir)
    return operating_day.daily_then_retry(t.universe, t.daily_facts, t.retry_queue, t.chart_responses, run_date, load_at, retry_at)[0]
