"""Readers for the landed and stored tables.

Every reader declares its schema. Parquet is the working format; CSV is the
exchange format and is read as text and cast by column name, because a CSV
schema binds by position and would silently shift columns.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinledger import schemas
from coinledger.functions import to_day


class MissingColumnError(ValueError):
    """A table lacks a column the job requires."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a ``name.parquet`` file or folder, else ``name``."""
    return os.path.join(root, f"{name}.parquet")


def _fmt_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "csv" if path.lower().rstrip("/").endswith(".csv") else "parquet"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def cast_to_schema(df: DataFrame, schema: StructType, fill_missing: bool = True) -> DataFrame:
    """Select the schema's columns by name and cast them; absent columns become nulls."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif fill_missing:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            raise MissingColumnError(f"column {f.name!r} is missing")
    return df.select(*cols)


def coerce_and_default(df: DataFrame, schema: StructType, defaults: dict | None = None) -> DataFrame:
    """Cast to the schema by name, add absent columns, fill nulls from ``defaults`` and read NaN as null."""
    defaults = defaults or {}
    out = cast_to_schema(df, schema)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "double":
            c = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
        if f.name in defaults:
            c = F.coalesce(c, F.lit(defaults[f.name]).cast(f.dataType))
        cols.append(c.alias(f.name))
    return out.select(*cols)


def _read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )


def _csv_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f.name)
        tname = f.dataType.typeName()
        blank = (c.isNull()) | (F.trim(c) == "")
        if tname in ("integer", "long"):
            # "1.0" does not cast straight to an integer; go through double.
            v = F.when(blank, None).otherwise(c.try_cast("double").cast(f.dataType))
        elif tname == "date":
            v = F.when(blank, None).otherwise(to_day(c))
        elif tname == "string":
            v = c
        else:
            v = F.when(blank, None).otherwise(c.try_cast(f.dataType))
        cols.append(v.alias(f.name))
    return df.select(*cols)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str | None = None,
) -> DataFrame:
    """Read a table with a declared schema. Parquet columns bind by name; CSV text is cast by name."""
    fmt = _fmt_of(path, fmt)
    if fmt == "csv":
        return _csv_to_schema(_read_csv_text(spark, path), schema)
    return spark.read.schema(schema).parquet(path)


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables (see :data:`coinledger.schemas.TABLES`) from a folder."""
    if name == "chart_responses":
        return read_chart_responses(spark, table_path(root, name))
    return read_table(spark, table_path(root, name), schemas.TABLES[name])


def scan_universe(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the coin dimension; fail naming the column if any of its four columns is absent.

    The rank column is required but dropped: the result is ``id, symbol, name``.
    A missing file raises as well.
    """
    fmt = _fmt_of(path, fmt)
    raw = _read_csv_text(spark, path) if fmt == "csv" else spark.read.parquet(path)
    for name in schemas.UNIVERSE_REQUIRED:
        if name not in raw.columns:
            raise MissingColumnError(f"coin universe lacks required column {name!r}")
    return raw.select(
        F.col("id").cast("string").alias("id"),
        F.col("symbol").cast("string").alias("symbol"),
        F.col("name").cast("string").alias("name"),
    )


def scan_facts(
    spark: SparkSession,
    path: str,
    on_missing: str = "empty",
    fmt: str | None = None,
) -> DataFrame:
    """Read the stored daily fact table with its declared schema.

    ``on_missing="empty"`` turns an absent table into an empty one (a first daily
    load); ``"error"`` raises (retry and top-up need stored facts). A file in the
    history layout, which has no ``date`` column, is rejected.
    """
    fmt = _fmt_of(path, fmt)
    try:
        probe = _read_csv_text(spark, path) if fmt == "csv" else spark.read.parquet(path)
    except AnalysisException:
        if on_missing == "error":
            raise
        return empty_frame(spark, schemas.DAILY_FACTS)
    if "date" not in probe.columns:
        raise MissingColumnError("fact table lacks required column 'date'")
    if fmt == "csv":
        return _csv_to_schema(probe, schemas.DAILY_FACTS)
    return spark.read.schema(schemas.DAILY_FACTS).parquet(path)


def normalize_queue(queue: DataFrame) -> DataFrame:
    """Queue defaults: null ``attempts`` is 0, null ``last_error`` is empty text, null ``status`` is queued."""
    return coerce_and_default(queue, schemas.RETRY_QUEUE, {"attempts": 0, "last_error": "", "status": "queued"})


def scan_queue(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the retry queue with its declared schema and defaults; a missing queue means no work."""
    try:
        raw = read_table(spark, path, schemas.RETRY_QUEUE, fmt)
        if _fmt_of(path, fmt) == "parquet":
            raw.schema  # resolve now, so a missing path raises here
    except AnalysisException:
        raw = empty_frame(spark, schemas.RETRY_QUEUE)
    return normalize_queue(raw)


def read_chart_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed chart attempts with their declared schema."""
    return read_table(spark, path, schemas.CHART_RESPONSES)


def read_listing_pages(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.LISTING_PAGES)


def read_history(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, path, schemas.HISTORY_FACTS, fmt)
