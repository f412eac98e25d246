"""Column-level helpers: ids, epoch and calendar arithmetic, percent returns."""

from coinledger.functions.columns import (
    MS_PER_DAY,
    as_date,
    date_lit,
    distance_to_midnight,
    epoch_ms_to_utc,
    first_label,
    hour_start,
    is_success_status,
    lookback_days,
    midnight_ms,
    nan_to_null,
    normalize_id,
    pct_return,
    row_pct_return,
    run_stamp_text,
    to_day,
    ts_lit,
    ts_to_ms,
    utc_date_of_ms,
    utc_date_of_ts,
    utc_day_number,
    utc_instant,
)

__all__ = [
    "MS_PER_DAY",
    "as_date",
    "date_lit",
    "distance_to_midnight",
    "epoch_ms_to_utc",
    "first_label",
    "hour_start",
    "is_success_status",
    "lookback_days",
    "midnight_ms",
    "nan_to_null",
    "normalize_id",
    "pct_return",
    "row_pct_return",
    "run_stamp_text",
    "to_day",
    "ts_lit",
    "ts_to_ms",
    "utc_date_of_ms",
    "utc_date_of_ts",
    "utc_day_number",
    "utc_instant",
]
