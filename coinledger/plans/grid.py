"""Daily price grids: the sample nearest each midnight, for every coin and day of a span.

``midnight_price_grid`` builds the grid from all landed samples;
``history_to_daily`` bridges the history layout to the daily layout, so stored
backfills can seed a daily fact table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinledger.functions import ts_lit, utc_date_of_ms
from coinledger.operators.facts import calendar_returns, project_daily
from coinledger.operators.history import one_per_sample
from coinledger.operators.queue import span_targets
from coinledger.operators.series import nearest_to_midnight


def midnight_price_grid(
    samples: DataFrame,
    coins: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
) -> DataFrame:
    """Per coin with samples and day of ``start..end``: the nearest sample and calendar returns.

    ``samples`` is one row per ``(id, timestamp_ms)`` (see ``aligned_samples``);
    returns compare with this grid's own price 1, 7 and 30 days earlier.
    """
    # With no distance limit every target of a coin that has samples gets a pick, so coins
    # without samples are exactly those whose picks are null: no second pass over samples.
    picks = nearest_to_midnight(samples, span_targets(coins.select("id").distinct(), start, end))
    rows = picks.where(F.col("sample_ms").isNotNull()).select(
        "id",
        "date",
        "sample_ms",
        F.col("price").alias("current_price"),
        "market_cap",
        "total_volume",
    )
    return calendar_returns(rows)


def history_to_daily(history: DataFrame, run_stamp: str | dt.datetime) -> DataFrame:
    """Daily-layout rows from stored history: per coin and day of its span, the sample nearest midnight.

    Repeated sample times keep the highest price; symbol and name come from the
    picked row, and returns are calendar returns against this output's prices.
    """
    s = one_per_sample(history).select(
        "id",
        "timestamp_ms",
        F.col("current_price").alias("price"),
        "market_cap",
        "total_volume",
        "symbol",
        "name",
    )
    span = s.groupBy("id").agg(
        utc_date_of_ms(F.min("timestamp_ms")).alias("_lo"), utc_date_of_ms(F.max("timestamp_ms")).alias("_hi")
    )
    targets = span.select("id", F.explode(F.sequence("_lo", "_hi")).alias("date"))
    picks = nearest_to_midnight(
        s, targets, values=("price", "market_cap", "total_volume", "symbol", "name")
    )
    rows = picks.select(
        "id",
        "symbol",
        "name",
        "date",
        F.col("price").alias("current_price"),
        "market_cap",
        "total_volume",
    )
    return project_daily(calendar_returns(rows), ts_lit(run_stamp))
