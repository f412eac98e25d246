"""Near-duplicate vectors: all pairs with a cosine at or over a threshold, found exactly.

For unit vectors a cosine bound is a distance bound r, so this is a range join.
Vectors go to the cell of their nearest pivot. By the triangle inequality, taken
along the line between two pivots, a vector can have a partner in another cell
only if it lies within r of the border; it is copied to just those cells. Each
cell then finds the partners of its own vectors without the others. Large cells
are cut into blocks, every block of own vectors meeting every block of the cell.

Where vectors show no clusters, most lie near most borders and the work is that
of comparing all pairs; the result is the same.

Defined cases: equal vectors are compared once; null or zero vectors and those
with null or non-finite components link with nothing, nor do vectors of
different lengths; rows with a null id aren't compared; rows that share an id are
one item with several vectors; an empty table gives no rows. Other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinledger.llm.components import connected_components
from coinledger.session import materialize

THRESHOLD = 0.95
CELL_ROWS = 16_384
BLOCK_ROWS = 8_192
MOST_PIVOTS = 512
_STRIP = 512


def unit_rows(column: pa.Array, dims: int) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def linked_blocks(own: np.ndarray, others: np.ndarray, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """Which of ``others`` reach the threshold with ``own``, a strip of rows at a time: (first row, mask).

    Single precision decides clear cases, double precision those near the threshold.
    """
    fast = others.astype(np.float32).T.copy()
    for at in range(0, len(own), _STRIP):
        cosine = own[at : at + _STRIP].astype(np.float32) @ fast
        mask = cosine >= threshold
        i, j = np.nonzero(np.abs(cosine - threshold) < 1e-5)
        if len(i):
            mask[i, j] = np.einsum("ij,ij->i", own[at + i], others[j]) >= threshold
        yield at, mask


def _least_reached(mask: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row and column of a bipartite graph the least id of its component."""
    far, rows, columns = np.iinfo(np.int64).max, row_ids.copy(), column_ids.copy()
    while True:
        new_rows = np.minimum(rows, np.where(mask, columns, far).min(axis=1))
        new_columns = np.minimum(columns, np.where(mask, new_rows[:, None], far).min(axis=0))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = THRESHOLD, cell_rows: int = CELL_ROWS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id and kept (vec_id = component_id)."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    classes = usable.groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    classes = materialize(classes.withColumn("dims", F.size("embedding")))

    compared = None
    for dims, n in sorted((r.dims, r["count"]) for r in classes.groupBy("dims").count().collect()):
        part = _compare(classes.where(F.col("dims") == dims), dims, n, threshold, cell_rows, block_rows)
        compared = part if compared is None else compared.unionByName(part)
    if compared is None:
        compared = vectors.sparkSession.createDataFrame([], "rep bigint, links bigint, least bigint")
    compared = materialize(compared)
    linked = compared.groupBy("rep").agg(F.sum("links").alias("links"))
    reached = connected_components(compared.select("rep", "least")).withColumnRenamed("id", "rep")
    known = classes.join(linked, "rep", "left").join(reached, "rep", "left")
    component = F.coalesce("component", "rep", "vec_id")
    named = rows.withColumn("embedding", F.when(F.col("vec_id").isNotNull(), F.col("embedding")))
    return named.join(known, "embedding", "left").select(
        "vec_id",
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def _compare(classes: DataFrame, dims: int, n: int, threshold: float, cell_rows: int, block_rows: int) -> DataFrame:
    """Links of each class (rep, links), and the least rep it was seen linked with."""
    radius = np.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9
    chosen = classes.orderBy(F.xxhash64("embedding"), "rep").limit(min(MOST_PIVOTS, -(-n // cell_rows)))
    pivots = unit_rows(pa.array([r.embedding for r in chosen.select("embedding").collect()], pa.list_(pa.float64())), dims)
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-18))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = unit_rows(batch.column(2), dims) @ pivots.T
            home = near.argmax(axis=1)
            border = (near[np.arange(len(near)), home][:, None] - near) / between[home]
            row, cell = np.nonzero((border <= radius) | (np.arange(len(pivots)) == home[:, None]))
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(row)) for c in batch.columns), pa.array(cell), pa.array(home[row] == cell)],
                ["rep", "copies", "embedding", "cell", "own"],
            )

    schema = "rep bigint, copies bigint, embedding array<double>, cell bigint, own boolean"
    placed = classes.select("rep", "copies", "embedding").mapInArrow(place, schema)
    sizes = placed.groupBy("cell").agg(F.sum(F.col("own").cast("long")).alias("own_rows"), F.count(F.lit(1)).alias("rows"))
    cuts = sizes.select("cell", F.ceil(F.col("own_rows") / block_rows).alias("own_cuts"), F.ceil(F.col("rows") / block_rows).alias("cuts"))
    cut = placed.join(F.broadcast(cuts), "cell")  # a row for each pivot

    def every(cuts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(cuts) - 1))

    turn = F.xxhash64("rep")
    own_side = cut.where("own").select("*", F.pmod(turn, "own_cuts").alias("a"), every("cuts").alias("b"))
    other_side = cut.select("*", every("own_cuts").alias("a"), F.pmod(turn, "cuts").alias("b")).withColumn("own", F.lit(False))

    def join(group: pa.Table) -> pa.Table:
        is_own = group.column("own").to_numpy()
        x, ids, copies = unit_rows(group.column("embedding"), dims), group.column("rep").to_numpy(), group.column("copies").to_numpy()
        own_ids, other_ids, other_copies = ids[is_own], ids[~is_own], copies[~is_own]
        links, seen = np.zeros(len(own_ids), dtype=np.int64), []
        for at, mask in linked_blocks(x[is_own], x[~is_own], threshold):
            mask &= own_ids[at : at + len(mask), None] != other_ids
            r, c = np.flatnonzero(mask.any(axis=1)), np.flatnonzero(mask.any(axis=0))
            if len(r):
                links[at + r] = mask[r] @ other_copies
                least = np.concatenate(_least_reached(mask[np.ix_(r, c)], own_ids[at + r], other_ids[c]))
                seen.append(np.c_[np.r_[own_ids[at + r], other_ids[c]], least])
        pairs = np.unique(np.concatenate(seen), axis=0) if seen else np.zeros((0, 2), dtype=np.int64)
        some = np.flatnonzero(links)
        return pa.table(
            {
                "rep": np.r_[own_ids[some], pairs[:, 0]],
                "links": np.r_[links[some], np.zeros(len(pairs), dtype=np.int64)],
                "least": np.r_[own_ids[some], pairs[:, 1]],
            }
        )

    columns = ["rep", "copies", "embedding", "own", "cell", "a", "b"]
    met = own_side.select(columns).unionByName(other_side.select(columns))
    return met.groupBy("cell", "a", "b").applyInArrow(join, "rep bigint, links bigint, least bigint")
