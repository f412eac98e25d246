"""Facts rebuilt from landed responses: which request fills a day, and which bases a return may know."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from coinledger import schemas
from coinledger.plans import rebuild

UTC = dt.timezone.utc
D = dt.date(2025, 12, 1)
M = 1764547200000
DAY = 86_400_000


def _body(prices):
    points = [[M + day * DAY, price] for day, price in prices.items()]
    return json.dumps({"prices": points, "market_caps": points, "total_volumes": points})


@pytest.fixture
def landed(spark):
    def row(k, job, day, hour, body, pass_no=1, status=200):
        at = dt.datetime(2025, 12, 1 + day, hour, tzinfo=UTC)
        return (k, k, "a", job, D + dt.timedelta(days=day), pass_no, 1, 5, at, at, status, body, None)

    # made-up requests: day 0 fails and is filled by the retry of day 2, day 1 loads in its second pass,
    # day 2 loads at once, day 3 has no request at all
    rows = [
        row(1, "daily", 0, 1, None, status=502),
        row(2, "daily", 1, 1, "not json"),
        row(3, "daily", 1, 2, _body({1: 20.0}), pass_no=2),
        row(4, "daily", 2, 1, _body({2: 30.0})),
        row(5, "retry", 2, 6, _body({0: 10.0, 1: 21.0})),
        row(6, "retry", 2, 18, _body({0: 11.0})),
    ]
    coins = spark.createDataFrame([("a", "s", "n")], "id string, symbol string, name string")
    return coins, spark.createDataFrame(rows, schemas.CHART_RESPONSES)


def test_days_are_filled_by_the_first_request_that_could(landed):
    facts, items = rebuild.rebuild_facts(*landed, D, D + dt.timedelta(days=3))
    got = {r.date.day: (r.current_price, r.last_pipeline_run_utc.hour, r.price_change_percentage_24h_in_currency) for r in facts.collect()}
    # day 1 was loaded before day 0 was filled, so it knows no base; day 2 knows day 1
    assert got == {1: (10.0, 6, None), 2: (20.0, 2, None), 3: (30.0, 1, pytest.approx(50.0))}
    assert [r.date.day for r in items.collect()] == [4]


def test_storing_twice_adds_nothing(landed, spark, tmp_path):
    span = D, D + dt.timedelta(days=3)
    assert rebuild.store_rebuilt_facts(*landed, f"{tmp_path}/facts", f"{tmp_path}/queue", *span) == 3
    assert rebuild.store_rebuilt_facts(*landed, f"{tmp_path}/facts", f"{tmp_path}/queue-again", *span) == 0
    assert spark.read.parquet(f"{tmp_path}/queue-again").count() == 1
