"""Outages, bursts, usage totals, active coins and snapshot differences against brute force on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.operators import activity, monitoring, outages
from coinledger.operators.snapshots import snapshot_diff

START = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


def attempts(spark, rows):
    """Landed attempts from (minutes after the start, coin, status), each a request of its own, landed twice."""
    full = []
    for i, (minutes, coin, status) in enumerate(rows):
        at = START + dt.timedelta(minutes=minutes)
        full += [(i, i, coin, "daily", at.date(), 1, 1, 5, at, at, status, None, None)] * 2
    return spark.createDataFrame(full, schemas.CHART_RESPONSES)


def test_outages_over_many_hours_end_with_the_next_success(spark):
    rows = [(0, "a", 429), (0, "b", 200), (5, "a", 500), (19, " A ", None), (25, "b", 200), (30, "a", 429), (3000, "b", 404), (3001, "b", 200), (9000, "c", 429), (9050, "c", 429)]
    found = outages.outages(attempts(spark, rows)).orderBy("started_at").collect()
    minutes = [tuple(int((t - START).total_seconds() // 60) for t in (r.started_at.astimezone(dt.timezone.utc), r.ended_at.astimezone(dt.timezone.utc))) for r in found]
    assert minutes == [(5, 25), (30, 3001), (9000, 9050)]
    assert [(r.attempts, r.coins) for r in found] == [(2, 1), (2, 2), (2, 1)]


def test_points_inside_periods_equal_a_loop(spark):
    draw = random.Random(2)
    points = [(i, START + dt.timedelta(seconds=draw.randrange(200_000))) for i in range(400)]
    periods = [(k, START + dt.timedelta(seconds=s), START + dt.timedelta(seconds=s + draw.choice([0, 1, 3600, 90_000]))) for k, s in enumerate(range(0, 200_000, 9_000))]
    joined = outages.inside_periods(
        spark.createDataFrame(points, "point int, at timestamp"), "at", spark.createDataFrame(periods, "period int, since timestamp, until timestamp"), "since", "until"
    )
    assert sorted((r.point, r.period) for r in joined.collect()) == sorted((p, k) for p, at in points for k, a, b in periods if a <= at < b)
    assert "NestedLoop" not in joined._jdf.queryExecution().executedPlan().toString()


def test_a_burst_ends_after_sixty_quiet_minutes(spark):
    rows = [(0, "a", 429), (59, "a", 500), (70, "a", 200), (118, "a", None), (178, "a", 429), (0, "b", 200)]
    found = monitoring.failure_bursts(attempts(spark, rows)).orderBy("started_at").collect()
    assert [(r.id, r.attempts, r.requests, r.rate_limited) for r in found] == [("a", 3, 3, 1), ("a", 1, 1, 1)]


def test_totals_differ_from_null_keys(spark):
    raw = attempts(spark, [(0, "a", 200), (2000, "a", 429), (2000, "b", 200)]).withColumn("job", F.when(F.col("response_id") > 0, F.col("job")))
    found = {(r.level, r.job, r.id): (r.attempts, r.requests, r.ok, r.coins) for r in monitoring.api_usage_totals(raw).collect() if r.level != "day"}
    assert found[("job", None, None)] == (1, 1, 1, 1) and found[("all", None, None)] == (3, 3, 2, 2)
    assert monitoring.api_usage_totals(raw.where("false")).count() == 0


def test_active_coins_from_stored_sketches(spark, tmp_path):
    draw = random.Random(3)
    rows = [(1440 * day, f"coin-{draw.randrange(4000)}", draw.choice([200, 200, 429])) for day in [0, 1, 2, 8, 40] for _ in range(1500)]
    rows.append((1440 * 80, "coin-1", 500))
    raw = attempts(spark, rows)
    early = F.col("response_id") % 3 > 0
    for part in (raw.where(early), raw.where(~early)):  # responses that land later only add sketches
        activity.store_day_sketches(part, str(tmp_path / "days"))
    days = {START.date() + dt.timedelta(days=minutes // 1440) for minutes, _, _ in rows}
    found = {(r.run_date, r.span_days): r.n_coins for r in activity.active_coins(spark.read.parquet(str(tmp_path / "days"))).collect()}
    assert set(found) == {(day, span) for day in days for span in (1, 7, 30)}
    for (day, span), n in found.items():
        exact = {coin for minutes, coin, status in rows if status == 200 and 0 <= (day - START.date()).days - minutes // 1440 < span}
        assert abs(n - len(exact)) <= 0.05 * len(exact)


def test_snapshot_diff_names_the_changed_columns(spark):
    schema = "id string, date date, name string, price double"
    day = START.date()
    before = spark.createDataFrame([("a", day, "A", 1.0), ("b", day, None, 2.0), ("c", day, "C", None), ("d", day, "D", 5.0), ("e", day, "E", 0.0)], schema)
    after = spark.createDataFrame([("a", day, "A", 1.0 + 1e-12), ("b", day, "B", 2.1), ("c", day, "C", 0.0), ("e", day, "E", 0.0), ("f", day, "F", 1.0)], schema)
    found = {r.id: (r.change, r.changed_columns) for r in snapshot_diff(before, after).collect()}
    assert found == {"b": ("changed", "name,price"), "c": ("changed", "price"), "d": ("removed", None), "f": ("added", None)}
    assert snapshot_diff(after, after).count() == 0


def test_a_catch_up_adds_and_never_removes(spark, sf0001):
    from coinledger.jobs.context import RUN_SPAN, Tables
    from coinledger.jobs.facts import catch_up_preview
    from coinledger.operators import facts
    from coinledger.plans.daily import daily_updates

    found = {r.change for r in catch_up_preview(spark, sf0001).select("change").distinct().collect()}
    assert "added" in found and "removed" not in found
    t = Tables(spark, sf0001)
    whole = t.daily_facts.unionByName(daily_updates(t.universe, t.daily_facts, t.chart_responses, *RUN_SPAN)[0])
    caught_up = facts.repaired_facts(whole)
    assert snapshot_diff(facts.clean_facts(caught_up), facts.repaired_facts(caught_up)).count() == 0
