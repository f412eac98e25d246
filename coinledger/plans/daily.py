"""Daily incremental load: one fact row per universe coin for one UTC day.

For each coin not yet stored for day ``D``, the landed daily responses are
resolved (pass 1, else pass 2, latest request within a pass), the sample
nearest ``D`` 00:00 UTC is picked and its 1/7/30-day calendar returns are
computed against stored prices. Coins that fail both passes become retry-queue
items. The result is data; :mod:`coinledger.sinks` applies it to storage in a
crash-safe order (facts first, then the queue).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.functions import as_date, date_lit, ts_lit
from coinledger.operators.facts import calendar_returns, price_per_day, project_daily
from coinledger.operators.queue import new_items, upsert_queue
from coinledger.operators.responses import (
    latest_request,
    midnight_requests,
    parse_once,
    resolve_requests,
    with_body_checks,
    with_midnight_samples,
)
from coinledger.operators.series import nearest_to_midnight

FACT_COLUMNS = [f.name for f in schemas.DAILY_FACTS.fields]
OK_STATES = ("ok", "ok_second_pass", "already_have")


def coin_labels(universe: DataFrame) -> DataFrame:
    """Distinct universe ids with their smallest ``(symbol, name)``."""
    g = universe.groupBy("id").agg(F.min(F.struct("symbol", "name")).alias("_l"))
    return g.select("id", F.col("_l.symbol").alias("symbol"), F.col("_l.name").alias("name"))


def daily_requests(responses: DataFrame, run_date: str | dt.date, job: str = "daily") -> DataFrame:
    """Requests of one job and run day, the latest one per coin and pass; their bodies are not looked at."""
    d = as_date(run_date)
    raw = responses.where((F.col("job") == job) & (F.col("run_date") == F.lit(d)))
    return latest_request(resolve_requests(raw), ["id", "pass_no"])


def pass_outcomes(requests: DataFrame, coins: DataFrame | None = None, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Per coin: pass-1 and pass-2 usability, the request to load from, and the final outcome.

    The second pass counts only when the first failed; a pass without a request
    fails. With ``coins`` the outcome covers exactly those coins; otherwise the
    coins with a pass-1 request. With requests of several days, ``keys`` names the day too.
    """
    p1 = requests.where(F.col("pass_no") == 1).select(
        *keys, F.col("usable").alias("_ok1"), F.col("failure").alias("_e1"), F.col("request_id").alias("_r1")
    )
    p2 = requests.where(F.col("pass_no") == 2).select(
        *keys, F.col("usable").alias("_ok2"), F.col("failure").alias("_e2"), F.col("request_id").alias("_r2")
    )
    base = coins.select(*keys) if coins is not None else p1.select(*keys)
    j = base.join(p1, list(keys), "left").join(p2, list(keys), "left")
    ok1 = F.coalesce(F.col("_ok1"), F.lit(False))
    ok2 = F.coalesce(F.col("_ok2"), F.lit(False))
    no_req = F.lit("no chart response landed for this pass")
    return j.select(
        *keys,
        F.when(ok1, F.lit("ok")).when(ok2, F.lit("ok_second_pass")).otherwise(F.lit("error_second_pass")).alias(
            "outcome"
        ),
        F.when(ok1, F.col("_r1")).when(ok2, F.col("_r2")).alias("request_id"),
        F.when(~ok1, F.coalesce(F.col("_e1"), no_req)).alias("error_first_pass"),
        F.when(~ok1 & ~ok2, F.coalesce(F.col("_e2"), no_req)).alias("error_second_pass"),
    )


def status_log(labels: DataFrame, stored_ids: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per coin and pass: already_have, ok, error_first_pass, ok_second_pass, error_second_pass."""
    have = labels.join(stored_ids, "id", "left_semi").select(
        "id", "symbol", "name", F.lit("already_have").alias("status"), F.lit(None).cast("string").alias("error")
    )
    o = labels.join(outcomes, "id")
    first = o.select(
        "id",
        "symbol",
        "name",
        F.when(F.col("outcome") == "ok", F.lit("ok")).otherwise(F.lit("error_first_pass")).alias("status"),
        F.col("error_first_pass").alias("error"),
    )
    second = o.where(F.col("outcome") != "ok").select(
        "id", "symbol", "name", F.col("outcome").alias("status"), F.col("error_second_pass").alias("error")
    )
    log = have.unionByName(first).unionByName(second)
    return log.select(
        "id",
        "symbol",
        "name",
        "status",
        F.when(F.col("status").isin("ok", "ok_second_pass"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("rows"),
        "error",
    )


def run_health(log: DataFrame) -> DataFrame:
    """One row: whether any coin is ok, ok on the second pass or already stored; coins; final failures."""
    return log.agg(
        F.coalesce(F.bool_or(F.col("status").isin(*OK_STATES)), F.lit(False)).alias("any_ok"),
        F.count_distinct("id").alias("n_coins"),
        F.count_distinct(F.when(F.col("status") == "error_second_pass", F.col("id"))).alias("n_failed"),
    )


def failures_to_queue(log: DataFrame, run_date: str | dt.date, now: str | dt.datetime) -> DataFrame:
    """Coins that failed both passes, as new queue items (queued once, first seen now)."""
    failed = log.where(F.col("status") == "error_second_pass").select("id", "symbol", "name", "error")
    return new_items(failed, run_date, now)


@dataclass
class DailyRun:
    """Outputs of one daily load."""

    new_facts: DataFrame
    status_log: DataFrame
    queue_items: DataFrame
    health: DataFrame
    outcomes: DataFrame

    def queue_after(self, queue: DataFrame, now: str | dt.datetime) -> DataFrame:
        """The retry queue with this run's final failures upserted."""
        return upsert_queue(queue, self.queue_items, now)


def daily_update(
    universe: DataFrame,
    facts: DataFrame,
    responses: DataFrame,
    run_date: str | dt.date,
    now: str | dt.datetime,
    job: str = "daily",
) -> DailyRun:
    """Load day ``run_date`` for every universe coin not yet stored for it.

    ``facts`` is the stored fact table (read for the key check at ``D`` and for
    base prices at ``D-1, D-7, D-30`` only, both pushed to the scan as date
    filters), ``responses`` the landed chart attempts.
    """
    d = as_date(run_date)
    labels = coin_labels(universe)
    stored_ids = facts.where(F.col("date") == F.lit(d)).select("id").distinct()
    todo = labels.join(stored_ids, "id", "left_anti")
    reqs, decoded = parse_once(daily_requests(responses, d, job))
    outcomes = pass_outcomes(reqs, todo)
    chosen = outcomes.where(F.col("request_id").isNotNull()).select("request_id")
    samples = decoded.join(chosen, "request_id", "left_semi")
    targets = todo.join(outcomes.where(F.col("request_id").isNotNull()).select("id"), "id", "left_semi").withColumn(
        "date", date_lit(d)
    )
    picks = nearest_to_midnight(samples.select("id", "timestamp_ms", "price", "market_cap", "total_volume"), targets)
    base_dates = [d - dt.timedelta(days=n) for n in schemas.HORIZONS]
    base = price_per_day(facts.where(F.col("date").isin(base_dates)))
    rows = picks.select(
        "id",
        "symbol",
        "name",
        "date",
        F.col("price").alias("current_price"),
        "market_cap",
        "total_volume",
    )
    new_facts = project_daily(calendar_returns(rows, base), ts_lit(now))
    log = status_log(labels, stored_ids, outcomes)
    return DailyRun(
        new_facts=new_facts,
        status_log=log,
        queue_items=failures_to_queue(log, d, now),
        health=run_health(log),
        outcomes=outcomes,
    )


def second_pass_merge(responses: DataFrame, run_date: str | dt.date, job: str = "daily") -> DataFrame:
    """Final outcome per coin with a pass-1 request: ok, ok_second_pass or error_second_pass."""
    reqs = with_body_checks(daily_requests(responses, run_date, job))
    return pass_outcomes(reqs).select("id", "outcome")


def daily_updates(
    universe: DataFrame,
    facts: DataFrame,
    responses: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    run_hour_seconds: int = 6 * 3600,
    job: str = "daily",
) -> tuple[DataFrame, DataFrame]:
    """The daily loads of days ``start..end`` at once, as if run day by day in date order.

    The rows a day adds depend only on that day's responses and on which keys
    are stored, never on rows added for other days; only returns look back, to
    the stored price or else the price added for that earlier day. So the
    sequential result is one batch computation: pick every (coin, run day) not
    stored, then take calendar returns over stored prices united with the new
    rows (their keys are disjoint). Each day's rows are stamped ``run day +
    run_hour_seconds``. Returns ``(new_facts, queue_items)``, the latter one item
    per coin and day that failed both passes.
    """
    return updates_from_samples(universe, facts, with_midnight_samples(responses), start, end, run_hour_seconds, job)


def updates_from_samples(
    universe: DataFrame,
    facts: DataFrame,
    attempts: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    run_hour_seconds: int = 6 * 3600,
    job: str = "daily",
) -> tuple[DataFrame, DataFrame]:
    """``daily_updates`` from attempts that ``with_midnight_samples`` has reduced to what a load takes from them."""
    lo, hi = date_lit(start), date_lit(end)
    key = ["id", "date"]
    landed = midnight_requests(attempts.where((F.col("job") == job) & F.col("run_date").between(lo, hi)))
    requests = latest_request(landed.withColumnRenamed("run_date", "date"), [*key, "pass_no"])
    stored = facts.where(F.col("date").between(lo, hi)).select(*key).distinct()
    # every coin and day of the span (a generator per coin row), minus stored keys
    todo = coin_labels(universe).select("*", F.explode(F.sequence(lo, hi)).alias("date")).join(stored, key, "left_anti")
    outcomes = pass_outcomes(requests, todo, tuple(key))
    picks = outcomes.select(*key, "request_id").join(landed.select("request_id", "sample"), "request_id")
    rows = todo.join(picks, key).select(
        "id",
        "symbol",
        "name",
        "date",
        F.col("sample.price").alias("current_price"),
        "sample.market_cap",
        "sample.total_volume",
    )
    reach = as_date(start) - dt.timedelta(days=max(schemas.HORIZONS))
    base = price_per_day(facts.where(F.col("date").between(F.lit(reach), hi))).unionByName(rows.select("id", "date", "current_price"))
    stamp = F.timestamp_seconds(F.unix_date("date").cast("long") * 86400 + F.lit(run_hour_seconds))
    new_facts = project_daily(calendar_returns(rows, base), stamp)
    failed = todo.join(outcomes.where(F.col("outcome") == "error_second_pass"), key)
    items = failed.select(
        "id",
        "symbol",
        "name",
        "date",
        F.lit("queued").alias("status"),
        F.lit(1).cast("int").alias("attempts"),
        F.coalesce(F.col("error_second_pass"), F.lit("")).alias("last_error"),
        stamp.alias("first_seen_utc"),
        stamp.alias("last_attempt_utc"),
    )
    return new_facts, items
