"""Operators on the daily fact table (grain: one row per coin and UTC day).

Per-coin windows here are safe at scale: a coin has at most one clean row per
calendar day, so a window partition is bounded by the length of the calendar,
not by the volume of data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from coinledger import schemas
from coinledger.functions import nan_to_null, pct_return


def nan_as_null(df: DataFrame) -> DataFrame:
    """Every double column with NaN read as null."""
    return df.select(
        *[
            nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, DoubleType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def _winner_order(tie_break: list[str] = ()) -> F.Column:
    p = nan_to_null("current_price")
    # remaining columns, each non-null first then larger first, make the choice deterministic
    rest = [e for c in tie_break for e in (F.col(c).isNotNull(), F.col(c))]
    return F.struct(F.col("last_pipeline_run_utc"), p.isNotNull(), p, *rest)


def clean_facts(facts: DataFrame) -> DataFrame:
    """One row per ``(id, date)``: the latest run's row, then the highest price (null and NaN last).

    All columns of the winning row are kept, NaN read as null. Rows equal in run
    and price are told apart by their other columns, larger and non-null first.
    """
    cols = [c for c in facts.columns if c not in ("id", "date")]
    f = nan_as_null(facts)
    ties = [c for c in cols if c not in ("last_pipeline_run_utc", "current_price")]
    g = f.groupBy("id", "date").agg(F.max_by(F.struct(*cols), _winner_order(ties)).alias("_w"))
    return g.select("id", "date", *[F.col(f"_w.{c}").alias(c) for c in cols]).select(*facts.columns)


def existing_keys(facts: DataFrame) -> DataFrame:
    """Distinct stored ``(id, date)`` keys; a row with a null price still counts."""
    return facts.select("id", "date").distinct()


def price_per_day(facts: DataFrame) -> DataFrame:
    """One stored price per key: the latest run's value, ties to the highest price, nulls and NaN last."""
    p = nan_to_null("current_price")
    return facts.groupBy("id", "date").agg(F.max_by(p, _winner_order()).alias("current_price"))


def calendar_returns(
    rows: DataFrame,
    prices: DataFrame | None = None,
    horizons: Iterable[int] = schemas.HORIZONS,
    price_col: str = "current_price",
    names: Iterable[str] = schemas.RETURN_COLUMNS,
) -> DataFrame:
    """Percent change of each row's price against the price exactly ``n`` calendar days earlier.

    The base comes from ``prices`` (``id, date, current_price``, unique per key)
    or, when that is omitted, from ``rows`` themselves. A missing day, a null
    price or a zero base gives null. All horizons share one window (one shuffle
    on ``id``, one sort) with a ``rangeBetween(-n, -n)`` frame on the day number.
    """
    horizons = list(horizons)
    names = list(names)
    day = F.unix_date("date")
    if prices is None:
        src = rows.withColumn("_d", day).withColumn("_bp", F.col(price_col))
        base_rows = None
    else:
        src = rows.withColumn("_d", day).withColumn("_bp", F.lit(None).cast("double")).withColumn("_own", F.lit(True))
        base_rows = prices.select(
            "id",
            F.unix_date("date").alias("_d"),
            nan_to_null(F.col("current_price")).alias("_bp"),
            F.lit(False).alias("_own"),
        )
        src = src.unionByName(base_rows, allowMissingColumns=True)
    out = src
    for n, name in zip(horizons, names):
        w = Window.partitionBy("id").orderBy("_d").rangeBetween(-n, -n)
        out = out.withColumn(name, pct_return(nan_to_null(F.col(price_col)), F.max("_bp").over(w)))
    if base_rows is not None:
        out = out.where(F.col("_own"))
    return out.drop("_d", "_bp", "_own")


def daily_returns(clean: DataFrame) -> DataFrame:
    """``r1`` of each clean key: percent change against the clean price of the day before."""
    return calendar_returns(clean, None, (1,), names=("r1",))


def repaired_facts(facts: DataFrame) -> DataFrame:
    """Clean facts with all three returns computed anew from the clean prices."""
    clean = clean_facts(facts).drop(*schemas.RETURN_COLUMNS)
    return calendar_returns(clean).select(*[f.name for f in schemas.DAILY_FACTS.fields])


def union_evolving(stored: DataFrame, new: DataFrame) -> DataFrame:
    """UNION ALL by column name, null-padding columns absent on either side; stored columns come first."""
    return stored.unionByName(new, allowMissingColumns=True)


def project_daily(picks: DataFrame, run_stamp: F.Column) -> DataFrame:
    """The 11-column daily row from picks with returns: ``date`` is the target day, the sample's own
    time is dropped, and every row of the run carries the same ``last_pipeline_run_utc``."""
    cols = [f.name for f in schemas.DAILY_FACTS.fields]
    if "current_price" not in picks.columns:
        picks = picks.withColumnRenamed("price", "current_price")
    return picks.select(*cols[:-1], run_stamp.alias(cols[-1]))


def attach_metadata(rows: DataFrame, coins: DataFrame, columns: tuple[str, ...] = ("symbol", "name")) -> DataFrame:
    """Label rows with dimension columns by ``id`` (an inner join: rows of unknown coins drop out)."""
    return rows.join(coins.select("id", *columns), "id")
