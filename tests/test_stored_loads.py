"""Loads that write their outputs, market-cap ranks over bands, and one parse for each body."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from coinledger.jobs import landing
from coinledger.jobs.context import DAILY_NOW, DAILY_RUN_DATE, LISTING_DAY, RETRY_NOW, Tables
from coinledger.operators.analytics import market_cap_rank
from coinledger.operators.queue import new_items
from coinledger.plans import stored


def rows(df):
    return sorted(map(str, df.collect()))


def stop(*_):
    raise RuntimeError("stopped")


@pytest.mark.parametrize("kind", ["daily", "retry"])
def test_a_load_stopped_before_the_queue_heals(spark, sf0001, tmp_path, monkeypatch, kind):
    t = Tables(spark, sf0001)
    coins = t.universe.select("id", "symbol", "name", F.lit("made up").alias("error"))
    queue = new_items(coins, "2026-01-20", "2026-01-20T06:00:00Z")
    retried = t.chart_responses.where("job = 'retry' and http_status = 200").agg(F.min("run_date")).first()[0]

    def load(name):
        if kind == "daily":
            return stored.store_daily_update(t.universe, t.chart_responses, queue, f"{tmp_path}/{name}", f"{tmp_path}/{run}", DAILY_RUN_DATE, DAILY_NOW)
        return stored.store_retry_drain(queue, t.chart_responses, f"{tmp_path}/{name}", f"{tmp_path}/{run}", retried, RETRY_NOW)

    run = "whole"
    added = load("facts")
    assert added > 0
    run = "stopped"
    with monkeypatch.context() as m:
        m.setattr(stored, "write_queue", stop)
        with pytest.raises(RuntimeError):
            load("facts-again")
    run = "healed"
    assert load("facts-again") == 0
    facts = spark.read.parquet(f"{tmp_path}/facts-again")
    assert facts.count() == facts.select("id", "date").distinct().count() == added
    assert rows(spark.read.parquet(f"{tmp_path}/healed/queue")) == rows(spark.read.parquet(f"{tmp_path}/whole/queue"))


def test_backfills_write_history_and_summary(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    assert stored.store_backfill(t.listing_pages, t.chart_responses, f"{tmp_path}/top", LISTING_DAY)
    history = spark.read.parquet(f"{tmp_path}/top/history")
    summary = spark.read.option("header", True).csv(f"{tmp_path}/top/summary")
    per_coin = {r.id: r["count"] for r in history.groupBy("id").count().collect()}
    assert per_coin and {r.id: int(r.rows) for r in summary.where("status = 'ok'").collect()} == per_coin
    assert stored.store_symbol_backfill(history, t.listing_pages, t.chart_responses, ["hxp"], f"{tmp_path}/topped", LISTING_DAY)
    assert rows(spark.read.parquet(f"{tmp_path}/topped/history").select("id", "timestamp_ms")) == rows(history.select("id", "timestamp_ms"))


def test_market_cap_ranks_equal_brute_force(spark):
    caps = [5.0, 5.0, 0.0, 0.0, -1.0, None, math.inf, math.nan, 1e12, 1.0000001e12, 5.01, 1e-9]
    days = [dt.date(2025, 12, 1), dt.date(2025, 12, 2)]
    facts = spark.createDataFrame([(f"c{i}", d, c) for d in days for i, c in enumerate(caps[d.day - 1 :])], "id string, date date, market_cap double")

    def size(c):  # not a number counts as larger than all numbers
        return (1, 0.0) if math.isnan(c) else (0, c)

    want = {(f"c{i}", d, 1 + sum(size(o) > size(c) for o in caps[d.day - 1 :] if o is not None)) for d in days for i, c in enumerate(caps[d.day - 1 :]) if c is not None}
    ranked = market_cap_rank(facts).collect()
    assert len(ranked) == len(want) and {(r.id, r.date, r["rank"]) for r in ranked} == want


def test_quarantine_parses_each_body_once(spark, sf0001):
    plan = landing.quarantine_bad_bodies(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
