"""Loads from the shell against a store, and one operating day in a single query."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from coinledger.jobs.context import Tables
from coinledger.plans import operating_day
from coinledger.plans.operating_day import daily_then_retry

DAY, LOAD_AT, RETRY_AT = "2026-01-25", "2026-01-25T06:00:00Z", "2026-01-25T06:15:00Z"


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_an_operating_day_adds_each_missing_key_once(spark, data_root, tables):
    t = Tables(spark, f"{data_root}/{tables}")
    added, queue = daily_then_retry(t.universe, t.daily_facts, t.retry_queue, t.chart_responses, DAY, LOAD_AT, RETRY_AT)
    assert added.count() == added.select("id", "date").distinct().count() > 0
    assert added.join(t.daily_facts, ["id", "date"], "left_semi").isEmpty()
    whole = t.daily_facts.unionByName(added.drop("run"))
    coins = t.universe.select("id").distinct()
    stored, queued = (df.where(F.col("date") == DAY).select("id").distinct() for df in (whole, queue))
    assert coins.intersect(stored).count() + coins.intersect(queued).count() == coins.count() and coins.intersect(stored).intersect(queued).isEmpty()
    again, _ = operating_day.daily_then_retry(t.universe, whole, queue, t.chart_responses, DAY, LOAD_AT, RETRY_AT)
    assert again.isEmpty()
