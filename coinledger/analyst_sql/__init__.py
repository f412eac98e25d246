"""The library's tables and functions by name, for analysts who work in plain SQL.

``register_views`` puts into the session:

* ``clean_facts`` - one stored fact row per coin and day;
* ``daily_series`` - price, cap and volume per coin and day, from facts and history;
* ``pct_return(now, past)`` - percent change, null for a missing or zero base.

Reports are ``.sql`` files beside this module; ``report`` runs one by its name.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from coinledger.operators.facts import clean_facts
from coinledger.plans.dashboard import daily_series


def register_views(spark: SparkSession, facts: DataFrame, history: DataFrame) -> None:
    """Make the views and functions known to the session, in place of earlier ones."""
    clean_facts(facts).createOrReplaceTempView("clean_facts")
    daily_series(facts, history).createOrReplaceTempView("daily_series")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION pct_return(now DOUBLE, past DOUBLE) RETURNS DOUBLE
        RETURN CASE WHEN past <> 0 THEN (now / past - 1) * 100 END
    """)


def report(spark: SparkSession, name: str) -> DataFrame:
    """The result of a report over the registered views."""
    return spark.sql(resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8"))
