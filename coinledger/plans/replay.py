"""Replay every retry run of a span in order, carrying queue and fact state from run to run.

Run by run, a queued item is satisfied once its key is stored, filled at the
first run whose latest request for its coin is usable, and otherwise marked
once per run whose request for its coin failed. Every item of a coin sees the
same sequence of runs, so the sequential replay needs no loop over runs:

* per coin, the first run with a usable request (``first_ok``) fills all of the
  coin's pending items from that run's body;
* the failing runs before it (or all of them, when none succeeds) add their
  count to ``attempts`` and leave the last failure's text and time;
* a filled row's returns look back to stored prices, or to rows filled in the
  same run earlier in queue order (one coin's fills all happen in one run).

Everything is an aggregation per coin or a join on ``(id, date)``; no item is
paired with runs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinledger.functions import date_lit
from coinledger.operators.facts import project_daily
from coinledger.operators.queue import QUEUE_COLUMNS, order_queue
from coinledger.operators.responses import latest_request, parse_once, resolve_requests
from coinledger.operators.series import nearest_to_midnight
from coinledger.plans.retry import lookback_keys, ordered_fill_returns, stored_keys_of, stored_prices_of
from coinledger.session import materialize

# Retry runs of a day: 06:15 and 18:15 UTC (seconds after midnight).
RUN_TIMES = (6 * 3600 + 15 * 60, 18 * 3600 + 15 * 60)


@dataclass
class ReplayResult:
    new_facts: DataFrame
    queue: DataFrame


def retry_runs(responses: DataFrame, start: str | dt.date, end: str | dt.date, job: str = "retry") -> DataFrame:
    """Per coin and retry run: the run's latest request, with the run's key and time.

    A run is a run day and its half: requests sent before 12:00 UTC belong to
    the morning run, later ones to the evening run.
    """
    raw = responses.where((F.col("job") == job) & F.col("run_date").between(date_lit(start), date_lit(end)))
    reqs = resolve_requests(raw)
    slot = (F.pmod(F.unix_seconds("requested_at"), F.lit(86400)) >= 12 * 3600).cast("int")
    reqs = reqs.withColumn("slot", slot)
    latest = latest_request(reqs, ["id", "run_date", "slot"])
    run_key = F.unix_date("run_date").cast("long") * 2 + F.col("slot")
    run_time = F.timestamp_seconds(
        F.unix_date("run_date").cast("long") * 86400
        + F.when(F.col("slot") == 0, F.lit(RUN_TIMES[0])).otherwise(F.lit(RUN_TIMES[1]))
    )
    return latest.withColumn("run_key", run_key).withColumn("run_time", run_time)


def replay_retry_runs(
    queue: DataFrame,
    facts: DataFrame,
    responses: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    job: str = "retry",
) -> ReplayResult:
    """The queue and the filled fact rows after every retry run of ``start..end``, in order."""
    runs, decoded = parse_once(retry_runs(responses, start, end, job))
    q = queue.select(*QUEUE_COLUMNS)
    keys = stored_keys_of(facts, q)
    pending = order_queue(q.join(keys, ["id", "date"], "left_anti"))

    first_ok = runs.where(F.col("usable")).groupBy("id").agg(
        F.min_by(F.struct("run_key", "request_id", "run_time"), "run_key").alias("_ok")
    )
    fails = (
        runs.where(~F.col("usable"))
        .join(first_ok, "id", "left")
        .where(F.col("_ok").isNull() | (F.col("run_key") < F.col("_ok.run_key")))
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("_n_fail"),
            F.max_by(F.struct("run_time", "failure"), "run_key").alias("_last"),
        )
    )

    # fills: every pending item of a coin with a usable run, from that run's body
    chosen = first_ok.select("id", F.col("_ok.request_id").alias("request_id"), F.col("_ok.run_time").alias("_now"))
    samples = decoded.join(chosen.select("request_id"), "request_id", "left_semi")
    tgt = pending.groupBy("id", "date").agg(F.min_by(F.struct("seq", "symbol", "name"), "seq").alias("_t"))
    targets = tgt.select(
        "id", "date", F.col("_t.seq").alias("seq"), F.col("_t.symbol").alias("symbol"), F.col("_t.name").alias("name")
    ).join(chosen.select("id"), "id", "left_semi")
    picks = nearest_to_midnight(samples.select("id", "timestamp_ms", "price", "market_cap", "total_volume"), targets)
    filled = materialize(
        picks.where(F.col("sample_ms").isNotNull()).select(
            "id", "symbol", "name", "date", "seq", F.col("price").alias("current_price"), "market_cap", "total_volume"
        )
    )
    stored = stored_prices_of(facts, lookback_keys(filled))
    with_ret = ordered_fill_returns(filled, stored).join(chosen.select("id", "_now"), "id")
    new_facts = project_daily(with_ret, F.col("_now"))

    # the queue: satisfied and filled items leave; the rest carry their coin's failed runs
    left = q.join(keys, ["id", "date"], "left_anti").join(filled.select("id", "date"), ["id", "date"], "left_anti")
    j = left.join(fails, "id", "left")
    hit = F.coalesce(F.col("_n_fail"), F.lit(0)) > 0
    final_queue = j.select(
        "id",
        "symbol",
        "name",
        "date",
        F.when(hit, F.lit("error")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.coalesce(F.col("attempts"), F.lit(0)) + F.col("_n_fail")).otherwise(F.col("attempts")).cast("int").alias("attempts"),
        F.when(hit, F.coalesce(F.col("_last.failure"), F.lit(""))).otherwise(F.col("last_error")).alias("last_error"),
        "first_seen_utc",
        F.when(hit, F.col("_last.run_time")).otherwise(F.col("last_attempt_utc")).alias("last_attempt_utc"),
    )
    return ReplayResult(new_facts=new_facts, queue=final_queue)
