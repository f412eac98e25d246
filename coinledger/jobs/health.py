"""Jobs on how the market API behaves: outages, bursts of failures, use of its budget, active coins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from coinledger.jobs.context import Tables
from coinledger.operators import activity, monitoring, outages
from coinledger.operators.responses import aligned_samples
from coinledger.session import checkpoint_dir, materialize


def api_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which no coin's request succeeded, and how much market data of them later responses recovered."""
    raw = Tables(spark, tables_dir).chart_responses
    return outages.with_recovered_samples(materialize(outages.outages(raw)), aligned_samples(raw))


def failure_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin the bursts in which its requests kept failing, and what they cost in attempts."""
    return monitoring.failure_bursts(Tables(spark, tables_dir).chart_responses)


def api_usage_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, requests and coins per job, day and coin, with totals at every level."""
    return monitoring.api_usage_totals(Tables(spark, tables_dir).chart_responses)


def active_coins_any_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many coins delivered data within the 1, 7 and 30 days up to each run day, from stored daily sketches."""
    path = f"{checkpoint_dir(spark)}/active-coins-{uuid.uuid4().hex}"
    activity.store_day_sketches(Tables(spark, tables_dir).chart_responses, path)
    return activity.active_coins(spark.read.parquet(path))
