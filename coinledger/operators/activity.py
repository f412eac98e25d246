"""Distinct coins with data over any span of days, from one small sketch for each day.

A sketch estimates how many different coins were put into it and merges with
others without counting a coin twice. Sketches of new days, or of responses that
landed late for an old one, are added as further rows; nothing stored is changed,
and no span needs the responses again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinledger.functions import is_success_status
from coinledger.operators.responses import MAX_ATTEMPTS, landed_attempts

# 2 ** 14 registers: a standard error of 0.8 %, 16 KB a day at most
REGISTERS_LOG2 = 14


def day_sketches(raw: DataFrame) -> DataFrame:
    """Per run day a sketch of the coins with a successful request (empty where there is none)."""
    a = landed_attempts(raw.select("id", "run_date", "attempt", "http_status"))
    active = F.when(F.col("attempt").between(1, MAX_ATTEMPTS) & is_success_status(), F.col("id"))
    return a.groupBy("run_date").agg(F.hll_sketch_agg(active, F.lit(REGISTERS_LOG2)).alias("coins"))


def store_day_sketches(raw: DataFrame, path: str) -> None:
    """Add the sketches of these responses to the table at ``path``."""
    day_sketches(raw).write.mode("append").parquet(path)


def active_coins(sketches: DataFrame, spans: Iterable[int] = (1, 7, 30)) -> DataFrame:
    """Per stored day and span length: about how many coins were active in the ``span_days`` days up to it."""
    lengths = F.explode(F.array(*[F.lit(n) for n in spans]))
    reach = sketches.select("run_date", "coins", lengths.alias("span_days")).select(
        "coins", "span_days", F.explode(F.transform(F.sequence(F.lit(0), F.col("span_days") - 1), lambda k: F.date_add("run_date", k))).alias("run_date")
    )
    merged = reach.join(sketches.select("run_date").distinct(), "run_date", "left_semi").groupBy("run_date", "span_days")
    return merged.agg(F.hll_sketch_estimate(F.hll_union_agg("coins")).cast("long").alias("n_coins"))
