"""Operational reports over landed chart attempts: outcomes, rate limits, landing delays.

All reports count each landed attempt once (by ``response_id``) and are
two-level aggregations: attempts to requests, then requests to the report key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinledger.functions import MS_PER_DAY, is_success_status, ts_to_ms
from coinledger.operators.responses import MAX_ATTEMPTS, distinct_attempts, landed_attempts


def delay_ms(landed: str = "landed_at", requested: str = "requested_at") -> Column:
    """Landing delay in whole milliseconds."""
    return ((F.unix_micros(landed) - F.unix_micros(requested)) / F.lit(1000)).cast("long")


def _in_limit() -> Column:
    return F.col("attempt").between(1, MAX_ATTEMPTS)


def response_outcome_counts(raw: DataFrame) -> DataFrame:
    """Per run day and job: requests, successful requests, attempts and transport errors."""
    a = distinct_attempts(raw, ["response_id", "request_id", "run_date", "job", "attempt", "http_status"])
    per_req = a.groupBy("request_id").agg(
        F.min("run_date").alias("run_date"),
        F.min("job").alias("job"),
        F.coalesce(F.bool_or(_in_limit() & is_success_status()), F.lit(False)).alias("ok"),
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("http_status").isNull(), F.lit(1))).alias("_transport"),
    )
    return per_req.groupBy("run_date", "job").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("ok"), F.lit(1))).alias("ok"),
        F.sum("_rows").cast("long").alias("attempts"),
        F.sum("_transport").cast("long").alias("transport_errors"),
    )


def rate_limit_report(raw: DataFrame) -> DataFrame:
    """Per coin: attempts, rate-limited attempts, and requests whose five attempts were all rate-limited."""
    a = distinct_attempts(raw, ["response_id", "request_id", "id", "attempt", "http_status"])
    limited = F.col("http_status") == 429
    per_req = a.groupBy("request_id").agg(
        F.min("id").alias("id"),
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(limited, F.lit(1))).alias("_limited"),
        F.count_distinct(F.when(_in_limit() & limited, F.col("attempt"))).alias("_lim_attempts"),
        F.count(F.when(_in_limit() & ~F.coalesce(limited, F.lit(False)), F.lit(1))).alias("_other"),
    )
    exhausted = (F.col("_lim_attempts") == MAX_ATTEMPTS) & (F.col("_other") == 0)
    return per_req.groupBy("id").agg(
        F.sum("_rows").cast("long").alias("attempts"),
        F.sum("_limited").cast("long").alias("limited"),
        F.count(F.when(exhausted, F.lit(1))).alias("exhausted"),
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per run day and job with late rows: rows landed at or after the end of their run day, and the largest delay."""
    a = distinct_attempts(raw, ["response_id", "run_date", "job", "requested_at", "landed_at"])
    end_of_day = (F.unix_date("run_date").cast("long") + 1) * F.lit(MS_PER_DAY)
    late = a.where(ts_to_ms("landed_at") >= end_of_day).withColumn("_delay", delay_ms())
    return late.groupBy("run_date", "job").agg(
        F.count(F.lit(1)).alias("late"),
        F.max("_delay").alias("max_delay_ms"),
    )


def landing_lag_percentiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per job: attempts and approximate 50th, 95th and 99th percentile of landing delay."""
    a = distinct_attempts(raw, ["response_id", "job", "requested_at", "landed_at"]).withColumn("_delay", delay_ms())
    g = a.groupBy("job").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_delay", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "job", "n", *[F.get(F.col("_q"), i).cast("long").alias(name) for i, name in enumerate(("p50", "p95", "p99"))]
    )


def approx_distinct_coins_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run day: approximate number of distinct coins with a successful request."""
    # A distinct-count sketch is insensitive to landing copies, so no de-duplication shuffle is needed.
    ok = landed_attempts(raw.select("id", "run_date", "attempt", "http_status")).where(
        _in_limit() & is_success_status()
    )
    return ok.groupBy("run_date").agg(F.approx_count_distinct("id", rsd).alias("n_coins"))


def failure_bursts(raw: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Per coin its bursts of failing attempts, each less than ``gap_minutes`` after the one before.

    Successes neither end a burst nor count in it.
    """
    a = distinct_attempts(raw, ["response_id", "request_id", "id", "requested_at", "http_status"]).where(~is_success_status())
    # attempts of one request at one instant come together first, so long bursts gather few rows
    limited = F.count(F.when(F.col("http_status") == 429, F.lit(1)))
    a = a.groupBy("id", "requested_at", "request_id").agg(F.count(F.lit(1)).alias("_n"), limited.alias("_limited"))
    # sessions that only touch are merged: a microsecond less keeps failures exactly the gap apart in two bursts
    gap = f"{gap_minutes * 60_000_000 - 1} microseconds"
    burst = a.groupBy("id", F.session_window("requested_at", gap).alias("_burst"))
    return burst.agg(
        F.min("requested_at").alias("started_at"),
        F.max("requested_at").alias("ended_at"),
        F.sum("_n").alias("attempts"),
        F.size(F.collect_set("request_id")).cast("long").alias("requests"),
        F.sum("_limited").alias("rate_limited"),
    ).drop("_burst")


def api_usage_totals(raw: DataFrame) -> DataFrame:
    """Attempts, requests, successful requests and coins at four levels: coin, day, job and all.

    ``level`` names what a row sums over, so a total is told apart from a null key.
    One scan and one grouping of attempts by request feed all levels.
    """
    a = distinct_attempts(raw, ["response_id", "request_id", "id", "job", "run_date", "attempt", "http_status"])
    ok = F.coalesce(F.bool_or(_in_limit() & is_success_status()), F.lit(False))
    requests = a.groupBy("job", "run_date", "id", "request_id").agg(F.count(F.lit(1)).alias("_n"), ok.alias("_ok"))
    requests = requests.withColumn("coin", F.col("id"))
    keys = [F.col(c) for c in ("job", "run_date", "id")]
    totals = requests.groupingSets([keys, keys[:2], keys[:1], []], *keys).agg(
        F.grouping_id().alias("_level"),
        F.sum("_n").alias("attempts"),
        F.count_distinct("request_id").alias("requests"),
        F.count_distinct(F.when(F.col("_ok"), F.col("request_id"))).alias("ok"),
        F.count_distinct("coin").alias("coins"),
    )
    level = F.when(F.col("_level") == 0, "coin").when(F.col("_level") == 1, "day").when(F.col("_level") == 3, "job").otherwise("all")
    return totals.select(level.alias("level"), "job", "run_date", "id", "attempts", "requests", "ok", "coins").where("attempts is not null")
