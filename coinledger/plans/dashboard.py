"""One daily series per coin for the dashboard: backfilled history and daily facts joined, measures taken across the seam."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinledger import schemas
from coinledger.operators.facts import calendar_returns, clean_facts, nan_as_null
from coinledger.plans.daily import coin_labels
from coinledger.plans.grid import history_to_daily

_MEASURES = ("current_price", "market_cap", "total_volume")


def daily_series(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Price, cap and volume per ``(id, date)`` of either table; a stored fact wins over history."""
    stored = clean_facts(facts.select("id", "date", *_MEASURES, "last_pipeline_run_utc")).select("id", "date", *_MEASURES)
    # the column order also ranks samples that share a time and a price
    samples = nan_as_null(history.select("id", "timestamp_ms", *_MEASURES, "symbol", "name"))
    older = history_to_daily(samples, "1970-01-01T00:00:00Z").select("id", "date", *_MEASURES)
    return stored.unionByName(older.join(stored.select("id", "date"), ["id", "date"], "left_anti"))


def dashboard_feed(facts: DataFrame, history: DataFrame, universe: DataFrame, days: int = 30) -> DataFrame:
    """The daily series with labels, calendar returns and the volatility of 1-day returns over ``days`` days.

    Volatility is null where fewer than two returns are known. Days without a row stay absent.
    """
    one_day = schemas.RETURN_COLUMNS[0]
    trailing = Window.partitionBy("id").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    volatility = F.when(F.count(one_day).over(trailing) >= 2, F.stddev_samp(one_day).over(trailing))
    rows = calendar_returns(daily_series(facts, history)).withColumn(f"volatility_{days}d", volatility)
    return rows.join(coin_labels(universe), "id", "left").select(
        "id", "symbol", "name", "date", *_MEASURES, *schemas.RETURN_COLUMNS, f"volatility_{days}d"
    )
