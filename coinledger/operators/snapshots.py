"""What differs between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

TOLERANCE = 1e-9


def _differs(before: Column, after: Column, kind: DataType, tolerance: float) -> Column:
    if not isinstance(kind, DoubleType):
        return ~before.eqNullSafe(after)
    apart = F.abs(before - after) > tolerance * F.greatest(F.abs(before), F.abs(after))
    return ~before.eqNullSafe(after) & F.coalesce(apart, F.lit(True))


def snapshot_diff(before: DataFrame, after: DataFrame, keys: Iterable[str] = ("id", "date"), tolerance: float = TOLERANCE) -> DataFrame:
    """One row per key that differs: ``change`` (added, removed or changed) and ``changed_columns``.

    Both snapshots hold a key once and have the columns of ``before``. Nulls equal
    each other only; numbers may differ by ``tolerance`` times the larger one.
    """
    keys = list(keys)
    columns = [f for f in before.schema.fields if f.name not in keys]
    sides = [df.select(*keys, F.struct(*[f.name for f in columns]).alias(side)) for df, side in ((before, "_before"), (after, "_after"))]
    both = sides[0].join(sides[1], keys, "full")
    named = [F.when(_differs(F.col("_before")[f.name], F.col("_after")[f.name], f.dataType, tolerance), F.lit(f.name)) for f in columns]
    change = F.when(F.col("_before").isNull(), "added").when(F.col("_after").isNull(), "removed").otherwise("changed")
    found = both.select(*keys, change.alias("change"), F.concat_ws(",", *named).alias("_names"))
    found = found.where((F.col("change") != "changed") | (F.col("_names") != ""))
    return found.select(*keys, "change", F.when(F.col("change") == "changed", F.col("_names")).alias("changed_columns"))
