"""Near-duplicate texts: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Each text becomes its set of shingle hashes and a MinHash signature, cut into
   bands. Documents with equal sets form a class; only classes go on.
2. Classes that agree in a whole band are candidates. Each points at the least
   class of its bucket, and connected candidates form a group: a bucket of any
   size costs one edge for each member, never a row for each pair.
3. The full sets of a group's members meet in one task. It compares the pairs
   that agree in a band, and returns a row for each class: its links, and the
   least class it is linked with. Groups over a memory bound are cut into blocks,
   and every two blocks meet.

The number of bands follows from the recall wanted at the threshold.

Defined cases: case and punctuation don't count; a text of under five words is
one shingle; a text without words (or null) links with nothing; rows with a null
id aren't compared; rows that share an id are one document with several texts;
an empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinledger.llm.components import connected_components
from coinledger.llm.words import hashed_words, mix, shingle_hashes
from coinledger.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
BAND_ROWS = 5
GROUP_SHINGLES = 3_000_000


def band_count(threshold: float = THRESHOLD, rows: int = BAND_ROWS, recall: float = RECALL) -> int:
    """Bands of ``rows`` values with which a pair at the threshold agrees in at least one with odds of ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)))


def signature(shingles: np.ndarray, bands: int, rows: int = BAND_ROWS) -> np.ndarray:
    """A 32-bit hash for each band of the MinHash signature."""
    n = bands * rows
    seeds = mix(np.arange(1, 2 * n + 1, dtype=np.uint64))
    factors, shifts = (seeds[:n] | np.uint64(1))[:, None], seeds[n:, None]
    least = np.full(n, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):  # keeps the products in the processor's cache
        least = np.minimum(least, (shingles[None, at : at + 4096] * factors + shifts).min(axis=1))
    total = np.zeros(bands, dtype=np.uint64)
    for row in (least >> np.uint64(20)).reshape(bands, rows).T:
        total = mix(total + row)
    return (total >> np.uint64(32)).astype(np.uint32)


def content_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _each_set(texts: pa.Array) -> Iterator[np.ndarray]:
    for words in hashed_words(texts):
        for a, b in zip(words.starts[:-1], words.starts[1:], strict=True):
            yield shingle_hashes(words.hashes[a:b], SHINGLE_WORDS)


def signatures(docs: DataFrame, bands: int) -> DataFrame:
    """Per document: id, content (a key of its shingle set, null without words), shingles (how many) and bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, signed = [], [], []
            for shingles in _each_set(batch.column(1)):
                keys.append(content_key(shingles) if len(shingles) else None)
                sizes.append(len(shingles))
                signed.append(signature(shingles, bands).view(np.int32) if len(shingles) else None)
            columns = [batch.column(0), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(signed, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "content", "shingles", "bands"])

    return docs.mapInArrow(sign, "id bigint, content binary, shingles bigint, bands array<int>")


def linked_rows(sets: list[np.ndarray], bands: np.ndarray, block: np.ndarray, across: bool) -> Iterator[tuple[int, np.ndarray]]:
    """Pairs at or over the threshold among the sets: for each i, the partners j > i.

    Only pairs that agree in a band are compared. ``across``: only pairs from two different blocks.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    here = np.zeros(int(codes.max()) + 1, dtype=bool)
    for i in range(len(sets) - 1):
        later = (bands[i + 1 :] == bands[i]).any(axis=1)
        if across:
            later &= block[i + 1 :] != block[i]
        j = np.flatnonzero(later) + i + 1
        j = j[np.minimum(sizes[j], sizes[i]) >= THRESHOLD * np.maximum(sizes[j], sizes[i])]
        if not len(j):
            continue
        own = codes[starts[i] : starts[i] + sizes[i]]
        here[own] = True
        shift = np.cumsum(sizes[j]) - sizes[j]
        at = np.repeat(starts[j] - shift, sizes[j]) + np.arange(int(sizes[j].sum()))
        shared = np.add.reduceat(here[codes[at]].astype(np.int64), shift)
        here[own] = False
        j = j[shared >= THRESHOLD * (sizes[i] + sizes[j] - shared) - 1e-9]
        if len(j):
            yield i, j


def _group_links(group: pa.Table) -> pa.Table:
    """A group's classes with their links in it, and the least class each is linked with by a chain of links."""
    wanted = list(zip(group.column("rep").to_pylist(), group.column("content").to_pylist(), strict=True))
    members = {}
    for row, shingles in enumerate(_each_set(group.column("text"))):
        # an id may stand on several rows: the class is the one whose content was asked for
        if wanted[row] not in members and content_key(shingles) == wanted[row][1]:
            members[wanted[row]] = row, shingles
    sets = [shingles for _, shingles in members.values()]
    group = group.take(pa.array([row for row, _ in members.values()], pa.int64()))
    reps, copies = group.column("rep").to_numpy(), group.column("copies").to_numpy()
    links, label = np.zeros(len(reps), dtype=np.int64), reps.copy()
    if len(sets) > 1:
        bands = np.array(group.column("bands").to_pylist(), dtype=np.int32)
        block = group.column("block").to_numpy()
        for i, j in linked_rows(sets, bands, block, bool(group.column("across")[0].as_py())):
            links[i] += copies[j].sum()
            links[j] += copies[i]
            joined = np.unique(label[np.r_[i, j]])
            if len(joined) > 1:
                label[np.isin(label, joined[1:])] = joined[0]
    return pa.table({"rep": reps, "links": links, "least": label})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """Per document: doc_id, n_links (other documents linked directly), class_id (least id reachable by links), kept.

    ``kept`` marks one document of each class. ``group_shingles`` bounds the
    shingles compared in one task; larger groups are cut into blocks.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(signatures(docs, band_count()))
    classes = (
        signed.where("id is not null and content is not null")
        .groupBy("content")
        .agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("shingles").alias("shingles"), F.first("bands").alias("bands"))
    )
    classes = materialize(classes)
    banded = classes.select("rep", F.posexplode("bands").alias("band", "bucket"))
    buckets = banded.groupBy("band", "bucket").agg(F.min("rep").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = connected_components(banded.join(buckets, ["band", "bucket"]).select("rep", "least"))

    members = classes.join(groups.withColumnRenamed("id", "rep"), "rep")
    blocks = members.groupBy("component").agg((F.floor(F.sum("shingles") / (group_shingles / 2)) + 1).alias("n"))
    blocks = blocks.select("component", F.when(F.col("n") <= 2, 1).otherwise(F.col("n")).alias("blocks"))
    placed = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("content"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    met = placed.withColumn("other", other).select(
        "rep", "content", "copies", "bands", "block",
        F.struct("component", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")).alias("meeting"),
        (F.col("block") != F.col("other")).alias("across"),
    )
    compared = (
        met.join(docs.withColumnRenamed("id", "rep"), "rep")
        .groupBy("meeting")
        .applyInArrow(_group_links, "rep bigint, links bigint, least bigint")
    )
    compared = materialize(compared)
    linked = compared.groupBy("rep").agg(F.sum("links").alias("links"))
    reached = connected_components(compared.select("rep", "least"))

    named = signed.withColumn("content", F.when(F.col("id").isNotNull(), F.col("content")))
    of_document = named.join(classes.select("content", "rep", "copies"), "content", "left")
    result = of_document.join(linked, "rep", "left").join(reached.withColumnRenamed("id", "rep"), "rep", "left")
    class_id = F.coalesce("component", "rep", "id")
    return result.select(
        F.col("id").alias("doc_id"),
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        class_id.alias("class_id"),
        F.coalesce(F.col("id") == class_id, F.lit(True)).alias("kept"),
    )
