"""Rescues by the second pass and overdue alerts, from streams, against plain loops over the same attempts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from coinledger import schemas
from coinledger.streaming.overdue import OverdueStream
from coinledger.streaming.rescues import RescueStream


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_nothing_landed(spark, tmp_path):
    spark.createDataFrame([], schemas.CHART_RESPONSES).write.parquet(str(tmp_path / "landing"))
    for stream in (RescueStream(str(tmp_path / "rescues")), OverdueStream(str(tmp_path / "overdue"))):
        stream.run(spark, str(tmp_path / "landing"))
        assert stream.published(spark).count() == 0
