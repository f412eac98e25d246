"""Declared schemas of every table the library reads or writes.

Tables are always read with these schemas, never inferred, so a file that
drifts from the layout fails loudly or is padded with nulls by name instead of
silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Coin dimension, one row per coin (the rank column is required on read but dropped).
UNIVERSE = _struct(
    ("id", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("rank_on_2025_12_01", IntegerType()),
)
UNIVERSE_REQUIRED = ("id", "symbol", "name", "rank_on_2025_12_01")

# Landed market-listing fetches, one row per page fetch.
LISTING_PAGES = _struct(
    ("page_id", LongType()),
    ("fetched_at", TimestampType()),
    ("vs_currency", StringType()),
    ("page", IntegerType()),
    ("per_page", IntegerType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

# One element of a listing body.
LISTING_ENTRY = _struct(
    ("id", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("current_price", DoubleType()),
    ("market_cap", DoubleType()),
    ("market_cap_rank", IntegerType()),
    ("total_volume", DoubleType()),
    ("last_updated", StringType()),
)
LISTING_BODY = ArrayType(LISTING_ENTRY)

# Landed chart API attempts, one row per attempt.
CHART_RESPONSES = _struct(
    ("response_id", LongType()),
    ("request_id", LongType()),
    ("id", StringType()),
    ("job", StringType()),
    ("run_date", DateType()),
    ("pass_no", IntegerType()),
    ("attempt", IntegerType()),
    ("days", IntegerType()),
    ("requested_at", TimestampType()),
    ("landed_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
    ("error", StringType()),
)

# A chart body: three lists of [epoch_ms, value] pairs.
_PAIRS = ArrayType(ArrayType(DoubleType()))
CHART_BODY = _struct(
    ("prices", _PAIRS),
    ("market_caps", _PAIRS),
    ("total_volumes", _PAIRS),
)
SERIES_NAMES = ("prices", "market_caps", "total_volumes")

RETURN_COLUMNS = (
    "price_change_percentage_24h_in_currency",
    "price_change_percentage_7d_in_currency",
    "price_change_percentage_30d_in_currency",
)
HORIZONS = (1, 7, 30)

# Daily fact table, key (id, date).
DAILY_FACTS = _struct(
    ("id", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("date", DateType()),
    ("current_price", DoubleType()),
    ("market_cap", DoubleType()),
    ("total_volume", DoubleType()),
    (RETURN_COLUMNS[0], DoubleType()),
    (RETURN_COLUMNS[1], DoubleType()),
    (RETURN_COLUMNS[2], DoubleType()),
    ("last_pipeline_run_utc", TimestampType()),
)

# Backfilled history, key (id, timestamp_utc).
HISTORY_FACTS = _struct(
    ("id", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("market_cap_rank", IntegerType()),
    ("timestamp_utc", TimestampType()),
    ("current_price", DoubleType()),
    ("market_cap", DoubleType()),
    ("total_volume", DoubleType()),
    (RETURN_COLUMNS[0], DoubleType()),
    (RETURN_COLUMNS[1], DoubleType()),
    (RETURN_COLUMNS[2], DoubleType()),
    ("timestamp_ms", LongType()),
)

# Retry queue, key (id, date).
RETRY_QUEUE = _struct(
    ("id", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("date", DateType()),
    ("status", StringType()),
    ("attempts", IntegerType()),
    ("last_error", StringType()),
    ("first_seen_utc", TimestampType()),
    ("last_attempt_utc", TimestampType()),
)

# Per-coin, per-pass status log of a daily load.
STATUS_LOG = _struct(
    ("id", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("status", StringType()),
    ("rows", LongType()),
    ("error", StringType()),
)

# Per-coin audit of a history backfill.
BACKFILL_SUMMARY = _struct(
    ("id", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("market_cap_rank", IntegerType()),
    ("status", StringType()),
    ("rows", LongType()),
    ("error", StringType()),
)

# Unique samples per coin and timestamp.
SAMPLES = _struct(
    ("id", StringType()),
    ("timestamp_ms", LongType()),
    ("timestamp_utc", TimestampType()),
    ("price", DoubleType()),
    ("market_cap", DoubleType()),
    ("total_volume", DoubleType()),
)

HOURLY_BARS = _struct(
    ("id", StringType()),
    ("hour", TimestampType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("n", LongType()),
)

RUN_HEALTH = _struct(
    ("any_ok", BooleanType()),
    ("n_coins", LongType()),
    ("n_failed", LongType()),
)

TABLES = {
    "coin_universe": UNIVERSE,
    "listing_pages": LISTING_PAGES,
    "chart_responses": CHART_RESPONSES,
    "daily_facts": DAILY_FACTS,
    "history_facts": HISTORY_FACTS,
    "retry_queue": RETRY_QUEUE,
}
