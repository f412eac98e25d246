"""Bodies are read where they are used, parsed once, and never stored; appends read only the days they write."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from coinledger import schemas
from coinledger.jobs import facts as fact_jobs
from coinledger.jobs import loads, queue
from coinledger.jobs.context import Tables
from coinledger.operators import responses
from coinledger.operators.series import nearest_to_midnight


def _scanned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marking_failures_reads_no_body(spark, sf0001):
    assert "body" not in _scanned(queue.mark_failures(spark, sf0001))


@pytest.mark.parametrize("job", [loads.daily_update, loads.retry_queue_drain, loads.daily_updates_span, queue.queue_lifecycle_replay])
def test_a_load_parses_each_body_once_and_stores_none(spark, sf0001, monkeypatch, job):
    stored = []

    def spy(df):
        stored.append((df.columns, df._jdf.queryExecution().optimizedPlan().toString()))
        return df.checkpoint()

    monkeypatch.setattr(responses, "materialize", spy)
    result = job(spark, sf0001)
    assert [plan.count("from_json") for _, plan in stored] == [1]
    assert all("body" not in columns for columns, _ in stored)
    assert "from_json" not in result._jdf.queryExecution().optimizedPlan().toString()


def test_a_body_is_judged_once_and_not_for_each_of_its_points(spark, sf0001, monkeypatch):
    plans = []

    def spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df.checkpoint()

    monkeypatch.setattr(responses, "materialize", spy)
    responses.parse_once(responses.resolve_requests(Tables(spark, sf0001).chart_responses))
    per_point, found, _ = plans[0].partition("Generate explode(")
    assert found and "forall" not in per_point


@pytest.mark.parametrize("job", [loads.daily_updates_span, fact_jobs.catch_up_preview])
def test_loads_of_a_span_reduce_bodies_before_any_shuffle(spark, sf0001, monkeypatch, job):
    plans = []

    def spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df.checkpoint()

    monkeypatch.setattr(responses, "materialize", spy)
    job(spark, sf0001)
    assert len(plans) == 1 and plans[0].rindex("Aggregate") < plans[0].index("from_json")


def test_a_midnight_sample_is_the_one_picked_from_all_samples(spark):
    day, night = dt.date(2025, 12, 2), 1764633600000
    at = dt.datetime(2025, 12, 2, 5, tzinfo=dt.timezone.utc)

    def body(prices, others=None):
        return json.dumps({"prices": prices, "market_caps": others or prices, "total_volumes": others or prices})

    # made-up answers: two samples as near, a repeated time, a null price, a nearer time that one list lacks
    good = [
        body([[night + 5, 1.0], [night - 5, 2.0], [night - 9, 3.0]]),
        body([[night, 4.0], [night, 5.0]]),
        body([[night - 3, None], [night + 4, 6.0]]),
        body([[night, 7.0], [night + 8, 8.0]], [[night + 8, 9.0]]),
    ]
    bad = [body([[night, 1.0]], [[night + 1, 1.0]]), "{broken", None]
    rows = [(k, k, f"c{k}", "daily", day, 1, 1, 1, at, at, 200, text, None) for k, text in enumerate(good + bad)]
    landed = spark.createDataFrame(rows, schemas.CHART_RESPONSES)

    samples = responses.request_samples(responses.resolve_requests(landed.where(f"request_id < {len(good)}")))
    picks = nearest_to_midnight(samples, samples.select("id", "run_date").distinct().withColumnRenamed("run_date", "date"))
    expected = {r.id: (r.sample_ms, r.price, r.market_cap, r.total_volume) for r in picks.collect()}
    found = responses.midnight_requests(responses.with_midnight_samples(landed)).collect()
    assert {r.id: tuple(r.sample) for r in found if r.usable} == expected and len(expected) == len(good)
    assert {r.id: r.failure for r in found if not r.usable} == {
        "c4": "empty price series", "c5": "unparseable chart body", "c6": "unparseable chart body"
    }


def test_outcomes_and_samples_equal_the_separate_functions(spark, sf0001):
    requests = responses.resolve_requests(Tables(spark, sf0001).chart_responses)
    outcomes, samples = responses.parse_once(requests)
    checked = responses.with_body_checks(requests)
    columns = ["request_id", "ok", "usable", "failure"]
    assert outcomes.select(columns).exceptAll(checked.select(columns)).isEmpty() and outcomes.count() == checked.count()
    expected = responses.request_samples(checked.where("usable"))
    assert samples.select(expected.columns).exceptAll(expected).isEmpty() and samples.count() == expected.count()
