"""Jobs over the landed chart API attempts: typing, resolution, decoding and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.jobs.context import RUN_SPAN, Tables
from coinledger.operators import facts as fact_ops
from coinledger.operators import monitoring, responses, series
from coinledger.operators.queue import span_targets
from coinledger.plans.daily import coin_labels
from coinledger.session import materialize


def ingest_chart_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed landing table: one row per attempt (copies removed), classified usable or not."""
    raw = Tables(spark, tables_dir).chart_responses
    # Classify before de-duplicating, so only the short kind label, not the body, is shuffled.
    parsed = responses.with_parsed_body(raw)
    kinded = parsed.withColumn("kind", responses.classify_attempt_kind(F.col("http_status"), F.col("_j")))
    a = responses.distinct_attempts(kinded, [c for c in kinded.columns if c not in ("error", "body", "_j")])
    return a.select(
        "response_id",
        "request_id",
        "id",
        "job",
        "run_date",
        "pass_no",
        "attempt",
        "requested_at",
        "landed_at",
        "http_status",
        "kind",
    )


def quarantine_bad_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful-status attempts whose body is unusable: ``parse`` or ``empty``."""
    raw = Tables(spark, tables_dir).chart_responses
    return responses.quarantine(raw).select("response_id", "request_id", "id", "reason")


def resolve_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per request: first successful attempt, else the last one."""
    r = responses.resolve_requests(Tables(spark, tables_dir).chart_responses)
    return r.select("request_id", "id", "job", "run_date", "pass_no", "ok", "attempt", "http_status")


def split_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: null when usable, else why not (``fetch``, ``parse`` or ``empty``)."""
    checked = responses.with_body_checks(responses.resolve_requests(Tables(spark, tables_dir).chart_responses))
    return checked.select("request_id", "id", "job", "run_date", "pass_no", "reason")


def decode_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per point of each successful body's three series."""
    return responses.decode_charts(responses.resolve_requests(Tables(spark, tables_dir).chart_responses))


def align_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, the three series joined on timestamp (repeats multiply)."""
    return responses.align_series(responses.resolve_requests(Tables(spark, tables_dir).chart_responses))


def aligned_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique samples per coin and timestamp from all successful responses, latest request winning."""
    return responses.aligned_samples(Tables(spark, tables_dir).chart_responses)


def sort_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin's samples numbered in time order."""
    # counted by day and numbered within it: both read the decoded times, not the bodies
    times = materialize(aligned_samples(spark, tables_dir).select("id", "timestamp_ms"))
    return series.sort_series(times).select("id", "timestamp_ms", "seq")


def attach_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of universe coins labelled with symbol and name (a repeated id takes its smallest pair)."""
    t = Tables(spark, tables_dir)
    s = aligned_samples(spark, tables_dir).select("id", "timestamp_ms", "price")
    return fact_ops.attach_metadata(s, coin_labels(t.universe)).select("id", "timestamp_ms", "symbol", "name", "price")


def nearest_to_midnight(
    spark: SparkSession, tables_dir: str, start: str = RUN_SPAN[0], end: str = RUN_SPAN[1]
) -> DataFrame:
    """For every coin with samples and every day of the span, the sample nearest 00:00 UTC."""
    edges = materialize(series.day_edges(aligned_samples(spark, tables_dir)))
    targets = span_targets(edges.select("id").distinct(), start, end)
    return series.nearest_edge(edges, targets).select(
        "id", "date", "sample_ms", "distance_ms", "price", "market_cap", "total_volume"
    )


def hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly OHLC price bars per coin."""
    return series.hourly_bars(aligned_samples(spark, tables_dir))


def sample_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin and UTC day: how many distinct samples there are."""
    return series.sample_density(aligned_samples(spark, tables_dir))


def response_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run day and job: requests, successful requests, attempts and transport errors."""
    return monitoring.response_outcome_counts(Tables(spark, tables_dir).chart_responses)


def rate_limit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin: attempts, rate-limited attempts and requests rate-limited on all five attempts."""
    return monitoring.rate_limit_report(Tables(spark, tables_dir).chart_responses)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run day and job: attempts that landed after their run day ended, and the largest delay."""
    return monitoring.late_arrivals(Tables(spark, tables_dir).chart_responses)


def landing_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: approximate median, 95th and 99th percentile of landing delay."""
    return monitoring.landing_lag_percentiles(Tables(spark, tables_dir).chart_responses)


def approx_distinct_coins_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run day: approximate number of coins with a successful request."""
    return monitoring.approx_distinct_coins_per_day(Tables(spark, tables_dir).chart_responses)
