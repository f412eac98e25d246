"""Loads that end in storage: each runs its plan and writes the outputs in an order that heals after a crash.

Facts are appended first, then the queue, the log or the summary follow as
snapshots in ``run_path``, a new folder for each attempt. When a run stops in
between, run it again from the same queue with another ``run_path``: keys that are
already stored are not written twice, and the queue comes out as if nothing had
happened. Everything written later is computed before the facts change.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame

from coinledger.plans.backfill import BackfillRun, backfill_history, backfill_symbols
from coinledger.plans.daily import daily_update
from coinledger.plans.retry import retry_drain
from coinledger.session import materialize
from coinledger.sinks.writers import append_facts, stored_facts, write_history_snapshot, write_queue, write_summary


def store_daily_update(
    universe: DataFrame, responses: DataFrame, queue: DataFrame, facts_path: str, run_path: str, run_date: str | dt.date, now: str | dt.datetime
) -> int:
    """Load one day: new facts, then ``queue`` with the final failures, then ``status_log``. Returns the facts added."""
    spark = universe.sparkSession
    run = daily_update(universe, stored_facts(spark, facts_path), responses, run_date, now)
    log, after = materialize(run.status_log), materialize(run.queue_after(queue, now))
    added = append_facts(spark, run.new_facts, facts_path)
    write_queue(after, f"{run_path}/queue")
    write_summary(log, f"{run_path}/status_log")
    return added


def store_retry_drain(
    queue: DataFrame, responses: DataFrame, facts_path: str, run_path: str, run_date: str | dt.date, now: str | dt.datetime
) -> int:
    """Drain the queue once: filled facts, then what remains of ``queue``, then ``summary``. Returns the facts added."""
    spark = queue.sparkSession
    run = retry_drain(queue, stored_facts(spark, facts_path), responses, run_date, now)
    after, summary = materialize(run.queue), materialize(run.summary)
    added = append_facts(spark, run.new_facts, facts_path)
    write_queue(after, f"{run_path}/queue")
    write_summary(summary, f"{run_path}/summary")
    return added


def _store_history(run: BackfillRun, run_path: str) -> bool:
    written = write_history_snapshot(run.history, f"{run_path}/history")
    write_summary(run.summary, f"{run_path}/summary")
    return written


def store_backfill(pages: DataFrame, responses: DataFrame, run_path: str, fetched_on: str | dt.date, n: int = 50) -> bool:
    """Load the histories of the top ``n`` coins: ``history``, then ``summary``. False where no history came."""
    return _store_history(backfill_history(pages, responses, fetched_on, n), run_path)


def store_symbol_backfill(
    stored_history: DataFrame, pages: DataFrame, responses: DataFrame, symbols: Iterable[str] | DataFrame, run_path: str, fetched_on: str | dt.date, n: int = 100
) -> bool:
    """Top up the stored history with chosen symbols: the merged ``history``, then ``summary``."""
    return _store_history(backfill_symbols(stored_history, pages, responses, symbols, fetched_on, n), run_path)
