"""Table readers with declared schemas (Parquet working format, CSV exchange format)."""

from coinledger.sources.tables import (
    MissingColumnError,
    cast_to_schema,
    coerce_and_default,
    empty_frame,
    normalize_queue,
    read_chart_responses,
    read_history,
    read_listing_pages,
    read_named,
    read_table,
    scan_facts,
    scan_queue,
    scan_universe,
    table_path,
)

__all__ = [
    "MissingColumnError",
    "cast_to_schema",
    "coerce_and_default",
    "empty_frame",
    "normalize_queue",
    "read_chart_responses",
    "read_history",
    "read_listing_pages",
    "read_named",
    "read_table",
    "scan_facts",
    "scan_queue",
    "scan_universe",
    "table_path",
]
