"""Bodies at the edge of valid JSON, column pruning of landed texts, fetch windows and the checkpoint folder."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from coinledger import schemas, session
from coinledger.operators import queue, responses

T = dt.datetime(2025, 12, 1, 0, 5, tzinfo=dt.timezone.utc)
M = 1764547200000


def landed(spark, bodies):
    # made-up attempts, one request each
    rows = [(i, i, "a", "intraday", dt.date(2025, 12, 1), 1, 1, 1, T, T, 200, body, None) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.CHART_RESPONSES)


def test_text_behind_the_object_makes_a_body_unusable(spark):
    series = [[M, 1.0]]
    body = json.dumps({"prices": series, "market_caps": series, "total_volumes": series})
    half = json.dumps({"prices": [[M, 1.0], None], "market_caps": series, "total_volumes": series})
    checked = responses.with_body_checks(responses.resolve_requests(landed(spark, [body, body + " \n", body + " xx", half])))
    got = {r.request_id: (r.usable, r.reason) for r in checked.collect()}
    assert got == {0: (True, None), 1: (True, None), 2: (False, "parse"), 3: (False, "parse")}


def test_outcomes_do_not_read_bodies(spark, tmp_path):
    path = str(tmp_path / "landed")
    landed(spark, ["{}"]).write.parquet(path)
    outcome = responses.resolve_requests(spark.read.parquet(path)).select("request_id", "ok", "attempt")
    plan = outcome._jdf.queryExecution().executedPlan().toString()
    assert "body" not in plan and "error" not in plan


def test_fetch_windows_follow_the_oldest_date_within_bounds(spark):
    today = dt.date(2026, 1, 25)
    rows = [(f"c{age}", today - dt.timedelta(days=age)) for age in (-3, 0, 1, 88, 200)]
    got = queue.plan_fetch_windows(spark.createDataFrame(rows, "id string, date date"), today).collect()
    assert {r.id: r.days for r in got} == {"c-3": 2, "c0": 2, "c1": 3, "c88": 90, "c200": 90}


class FakeSession:
    """A session with only what the checkpoint helper reads."""

    def __init__(self, master, preset=None):
        self.sparkContext, self.conf = self, self
        self.master, self.folder = master, preset

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, path):
        self.folder = path

    def get(self, key, default=None):
        return default


def test_checkpoint_folder_of_the_session_counts(tmp_path):
    assert session.checkpoint_dir(FakeSession("yarn", "hdfs://shared/ckpt")) == "hdfs://shared/ckpt"
    assert str(tmp_path) in session.checkpoint_dir(FakeSession("local[4]"), str(tmp_path))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_dir(FakeSession("yarn"))


def test_a_coin_without_return_pairs_has_a_row(spark):
    from coinledger.operators.analytics import momentum_persistence

    rows = spark.createDataFrame([("a", dt.date(2026, 1, 1), 1.0)], "id string, date date, current_price double")
    assert [tuple(r) for r in momentum_persistence(rows).collect()] == [("a", 0, None)]
