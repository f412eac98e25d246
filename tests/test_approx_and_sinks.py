"""Approximate reports stay within their stated error of exact values; sinks are safe to re-run."""

from __future__ import annotations

import math
import os

import pytest
from coinledger.jobs import facts as fact_jobs
from coinledger.jobs import landing
from coinledger.jobs import loads
from coinledger.jobs.context import Tables
from tests.compare import duck_result


def _rank_ok(values: list, got, q: float, slack: float = 0.01) -> bool:
    """``got`` is a value of the list whose rank lies within ``slack * n`` of ``ceil(q * n)``."""
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(1, slack * n)


def test_landing_lag_percentiles_within_rank_error(spark, sf001):
    got = {r.job: r for r in landing.landing_lag_percentiles(spark, sf001).collect()}
    exact = duck_result(
        sf001,
        "SELECT job, (epoch_us(landed_at) - epoch_us(requested_at)) // 1000 AS d "
        "FROM (SELECT DISTINCT response_id, job, requested_at, landed_at FROM chart_responses)",
    )
    for job, grp in exact.groupby("job"):
        vals = grp["d"].tolist()
        r = got[job]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, v, q)


def test_return_quartiles_within_rank_error(spark, sf001):
    from coinledger.operators.facts import clean_facts, daily_returns

    r1 = daily_returns(clean_facts(Tables(spark, sf001).daily_facts)).where("r1 IS NOT NULL").toPandas()
    got = {r.id: r for r in fact_jobs.approx_return_quantiles(spark, sf001).collect()}
    for cid, grp in r1.groupby("id"):
        vals = grp["r1"].tolist()
        r = got[cid]
        assert r.n == len(vals)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, v, q)


def test_distinct_coins_within_five_percent(spark, sf001):
    got = {r.run_date: r.n_coins for r in landing.approx_distinct_coins_per_day(spark, sf001).collect()}
    exact = duck_result(
        sf001,
        "SELECT run_date, count(DISTINCT lower(trim(id))) AS n FROM chart_responses "
        "WHERE attempt BETWEEN 1 AND 5 AND http_status BETWEEN 200 AND 399 GROUP BY run_date",
    )
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        assert abs(got[rec.run_date.date()] - rec.n) <= 0.05 * rec.n
