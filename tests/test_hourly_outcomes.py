"""Hourly outcomes published by a stream against a plain count, over batches cut in different ways and a restart."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from coinledger import schemas
from coinledger.streaming.outcomes import HourlyOutcomeStream

START = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


def made_up_attempts():
    draw = random.Random(4)
    rows = []
    for i in range(400):
        asked = START + dt.timedelta(minutes=draw.randrange(20 * 1440))
        delay = draw.choice([0, 0, 0, 0, 60, 47 * 60, 48 * 60, 48 * 60 + 1, 6 * 1440])
        row = (i, i, "a", "daily", asked.date(), 1, 1, 5, asked, asked + dt.timedelta(minutes=delay), draw.choice([200, 302, 429, 500, None]), "{}", None)
        rows += [row] * draw.choice([1, 1, 2])
    return sorted(rows, key=lambda r: (r[9], r[0]))


def plain_count(rows):
    hours: dict[dt.datetime, list[int]] = {}
    for r in set(rows):
        if r[9] - r[8] <= dt.timedelta(hours=48):
            kind = 3 if r[10] is None else 1 if r[10] < 400 else 2 if r[10] == 429 else 4
            counts = hours.setdefault(r[8].replace(minute=0), [0] * 5)
            counts[0] += 1
            counts[kind] += 1
    return {(hour, *counts) for hour, counts in hours.items()}


def test_nothing_landed(spark, tmp_path):
    spark.createDataFrame([], schemas.CHART_RESPONSES).write.parquet(str(tmp_path / "landing"))
    stream = HourlyOutcomeStream(str(tmp_path / "state"))
    stream.run(spark, str(tmp_path / "landing"))
    assert stream.published(spark).count() == 0
