"""Jobs over the stored daily fact table and the analytics built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger import analyst_sql, ml, schemas
from coinledger.jobs.context import RUN_SPAN, STORED_SPAN, Tables
from coinledger.operators import analytics, facts
from coinledger.operators.snapshots import snapshot_diff
from coinledger.plans import daily, dashboard


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.clean_facts(Tables(spark, tables_dir).daily_facts)


def fact_table_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per coin and day, the latest run winning, NaN read as null."""
    return _clean(spark, tables_dir)


def existing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored ``(id, date)`` keys."""
    return facts.existing_keys(Tables(spark, tables_dir).daily_facts)


def price_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored price per key, the latest run's."""
    return facts.price_per_day(Tables(spark, tables_dir).daily_facts)


def calendar_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored key with its price and 1, 7, 30-day calendar returns from stored prices."""
    p = facts.price_per_day(Tables(spark, tables_dir).daily_facts)
    out = facts.calendar_returns(p, None, names=("r1", "r7", "r30"))
    return out.select("id", "date", "current_price", "r1", "r7", "r30")


def recompute_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean facts with all three returns recomputed from clean prices (repairs stale returns)."""
    return facts.repaired_facts(Tables(spark, tables_dir).daily_facts)


def union_evolving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily-layout and history-layout tables unioned by column name, absent columns null."""
    t = Tables(spark, tables_dir)
    return facts.union_evolving(t.daily_facts, t.history_facts)


def rolling_volatility_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin and day: standard deviation of daily returns over the trailing 30 days."""
    return analytics.rolling_volatility(_clean(spark, tables_dir), 30)


def volatility_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin: mean and coefficient of variation of its rolling 30-day volatility."""
    return analytics.volatility_consistency(analytics.rolling_volatility(_clean(spark, tables_dir), 30))


def momentum_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin: correlation of trailing 7-day with following 7-day returns."""
    return analytics.momentum_persistence(_clean(spark, tables_dir), 7)


def top_movers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest 1-day returns on each stored day."""
    return analytics.top_movers(_clean(spark, tables_dir), 5)


def daily_market_cap_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every coin ranked by market cap on every stored day."""
    return analytics.market_cap_rank(_clean(spark, tables_dir))


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin: approximate quartiles of its daily returns."""
    return analytics.return_quantiles(_clean(spark, tables_dir))


def coverage_report(
    spark: SparkSession, tables_dir: str, start: str = STORED_SPAN[0], end: str = STORED_SPAN[1]
) -> DataFrame:
    """Per universe coin: span days stored, only queued, or missing."""
    t = Tables(spark, tables_dir)
    return analytics.coverage(t.universe, t.daily_facts, t.retry_queue, start, end)


def find_gaps(spark: SparkSession, tables_dir: str, start: str = STORED_SPAN[0], end: str = STORED_SPAN[1]) -> DataFrame:
    """Universe coin-days of the span neither stored nor queued."""
    t = Tables(spark, tables_dir)
    return analytics.find_gaps(t.universe, t.daily_facts, t.retry_queue, start, end)


def clean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean price series (``id, date, current_price``) used by the models."""
    return _clean(spark, tables_dir).select("id", "date", F.col("current_price"))


def momentum_sign_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-week direction per coin and day from trailing returns and volatility (time-split logistic regression)."""
    return ml.momentum_sign_classifier(_clean(spark, tables_dir))


def volatility_clusters(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Coins grouped into volatility regimes by k-means on their rolling-volatility profile."""
    return ml.volatility_clusters(_clean(spark, tables_dir), k)


def dashboard_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily series per coin from stored facts and backfilled history, with returns and volatility across the seam."""
    t = Tables(spark, tables_dir)
    return dashboard.dashboard_feed(t.daily_facts, t.history_facts, t.universe)


def momentum_by_market_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether 7-day momentum persists in rising and in falling markets."""
    t = Tables(spark, tables_dir)
    return analytics.momentum_by_market_phase(dashboard.daily_series(t.daily_facts, t.history_facts))


def catch_up_preview(spark: SparkSession, tables_dir: str, start: str = RUN_SPAN[0], end: str = RUN_SPAN[1]) -> DataFrame:
    """Which fact rows loading every missing day and repairing all returns would add or change. Nothing is written."""
    t = Tables(spark, tables_dir)
    added = daily.daily_updates(t.universe, t.daily_facts, t.chart_responses, start, end)[0]
    return snapshot_diff(facts.clean_facts(t.daily_facts), facts.repaired_facts(t.daily_facts.unionByName(added)))


def monthly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin and month: prices, return and deepest fall, answered in SQL over the registered views."""
    t = Tables(spark, tables_dir)
    analyst_sql.register_views(spark, t.daily_facts, t.history_facts)
    return analyst_sql.report(spark, "monthly_performance")


def momentum_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly returns and growth of five groups of coins sorted by their past week's return."""
    t = Tables(spark, tables_dir)
    return analytics.momentum_backtest(dashboard.daily_series(t.daily_facts, t.history_facts))
