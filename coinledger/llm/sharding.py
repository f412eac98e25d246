"""Shards by jump consistent hashing, from built-in column functions only.

A key's shard is found by a short chain of jumps: standing on shard ``b``, the
key's next random number names the next shard count at which the key would
move. The last jump below the shard count is its shard. No ring table is kept,
and when shards are appended a key either stays or moves to a new shard.

Defined cases: a null text has no bytes; all rows with a null key go to one
shard, as rows that share any key do, because the key alone decides; an empty
table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A chain of jumps below a million shards has about 14 links; one of over 120 has odds below 1e-60.
_MOST_JUMPS = 120
SLOT_BLOCK_ROWS = 50_000


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of a key of any type."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(state: Column, _: Column) -> Column:
        random = (F.shiftrightunsigned(F.xxhash64(key, state.next), 33) + 1) / F.lit(float(1 << 31))
        after = F.least(F.floor((state.next + 1) / random), F.lit(shards)).cast("long")
        moves = state.next < shards
        return F.struct(
            F.when(moves, state.next).otherwise(state.shard).alias("shard"),
            F.when(moves, after).otherwise(state.next).alias("next"),
        )

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, _MOST_JUMPS)))
    return F.aggregate(steps, start, jump, lambda s: s.shard.cast("int"))


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document: doc_id, size, text_crc32, law, shard, slot and grown_shard (with one shard more).

    ``size`` is the text's UTF-8 bytes plus 8 for the id. ``slot`` numbers the
    rows of a shard from 0 without gaps. A shard is numbered in blocks of about
    ``SLOT_BLOCK_ROWS`` rows, each shifted by the rows in the blocks before it,
    so no task sorts a whole shard. Texts do not pass through a shuffle.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col(id_col), shards).alias("shard"),
        jump_shard(F.col(id_col), shards + 1).alias("grown_shard"),
    )
    blocks = docs.count() // (shards * SLOT_BLOCK_ROWS) + 1
    placed = placed.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(blocks)))
    counts = placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("shift"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size"))
    return (
        placed.withColumn("within", within)
        .join(shifts, ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "law", "shard", (F.col("within") - 1 + F.col("shift")).cast("long").alias("slot"), "grown_shard")
    )


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id") -> None:
    """Write ``docs`` to the new folder ``path``, one sub-folder ``shard=N`` for each shard."""
    docs.withColumn("shard", jump_shard(F.col(id_col), shards)).write.partitionBy("shard").parquet(path)
