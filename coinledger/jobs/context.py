"""Shared context of the batch jobs: the landed tables of one folder and the default run calendar.

Each job is a function ``(spark, tables_dir, **params) -> DataFrame``. The
keyword defaults below describe the calendar of the landed data set the jobs
were built for (daily runs 2025-12-01..2026-01-29, stored facts up to
2026-01-24); pass other values to run another day.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from coinledger.sources import read_named, scan_universe, table_path

# Default run calendar.
DAILY_RUN_DATE = "2026-01-29"
DAILY_NOW = "2026-01-29T06:00:00Z"
RETRY_RUN_DATE = "2026-01-25"
RETRY_NOW = "2026-01-25T06:15:00Z"
RUN_SPAN = ("2025-12-01", "2026-01-29")
STORED_SPAN = ("2025-12-01", "2026-01-24")
LISTING_DAY = "2025-12-01"
LATER_LISTING_DAY = "2026-01-15"
HISTORY_STAMP = "2026-01-25T00:00:00Z"


class Tables:
    """Lazily read tables of one folder, each with its declared schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _t(self, name: str) -> DataFrame:
        return read_named(self.spark, self.root, name)

    @cached_property
    def universe(self) -> DataFrame:
        return scan_universe(self.spark, table_path(self.root, "coin_universe"))

    @cached_property
    def listing_pages(self) -> DataFrame:
        return self._t("listing_pages")

    @cached_property
    def chart_responses(self) -> DataFrame:
        return self._t("chart_responses")

    @cached_property
    def daily_facts(self) -> DataFrame:
        return self._t("daily_facts")

    @cached_property
    def history_facts(self) -> DataFrame:
        return self._t("history_facts")

    @cached_property
    def retry_queue(self) -> DataFrame:
        return self._t("retry_queue")
