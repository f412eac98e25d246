"""Passages that occur earlier in the corpus are removed from every later place.

A word goes if some run of ``window`` words that covers it also starts earlier: in
a document with a smaller id, or earlier in the same one. Suffix automata of the
passages' first places decide, by matching statistics, which spans of the later
places are known. Sending every document past every automaton would cost the
square of the corpus, so each automaton meets only what may match it:

1. texts are stored in blocks; each block sends the hashes of its windows, by range;
2. in each range, the first block and every later block with the same window are told;
3. first blocks give the passages that return later, later blocks the stretches in
   question, equal ones once;
4. one task for each first block builds the automaton of its passages and streams
   the stretches through it; spans of at least ``window`` known words are removed.

A window that is very common has one entry for each block, never a row for each
pair, and every automaton is bounded by the size of a block.

Defined cases: words are parted by ASCII white space and compared as they are; null
and empty texts have no words; rows with a null id come first; rows that share an
id come in the order of their texts where they lie in one block, else in that of
their blocks; a text longer than a block is a block of its own; an empty table
gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinledger.llm.storage import stored
from coinledger.llm.suffix_automaton import SuffixAutomaton
from coinledger.llm.words import mix, run_hashes, word_bounds

WINDOW = 20
BLOCK_BYTES = 1 << 20
RANGE_WINDOWS = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_IN_WORDS = np.ones(256, dtype=bool)
_IN_WORDS[[9, 10, 11, 12, 13, 32]] = False
_FIRST = np.iinfo(np.int64).min


def _planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then all second ones, and so on: the upper ones are alike and pack well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(dtype).ravel()


def text_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> DataFrame:
    """Texts in id order within blocks of about ``block_bytes``: their ids, sizes and packed bytes."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 24
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), (t.as_py() or "" for t in batch.column(1)), strict=True)
            rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
            at = 0
            while at < len(rows):
                end, size = at, 0
                while end < len(rows) and size < block_bytes:
                    size += len(rows[end][1])
                    end += 1
                texts = [text.encode() for _, text in rows[at:end]]
                data = b"".join(texts)
                columns = [[block], [[i for i, _ in rows[at:end]]], [[len(t) for t in texts]], [pa.compress(data, "zstd", asbytes=True)]]
                types = pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["block", "ids", "sizes", "data"])
                at, block = end, block + 1

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(gather, "block bigint, ids array<bigint>, sizes array<bigint>, data binary")


class _Block:
    """A block's texts with the places of their words and of all their windows."""

    def __init__(self, row: dict, window: int):
        self.number, self.ids = row["block"], row["ids"]
        offsets = np.cumsum([0, *row["sizes"]])
        self.data = pa.decompress(row["data"], int(offsets[-1]), "zstd", asbytes=True) if offsets[-1] else b""
        data = np.frombuffer(self.data, np.uint8)
        self.starts, self.ends, self.bounds = word_bounds(data, offsets, _IN_WORDS)
        # a window starts wherever as many words of the same text follow
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))
        self.windows = np.flatnonzero(np.arange(len(last)) + window <= last)
        words, total = run_hashes(data, self.starts, self.ends), np.zeros(max(0, len(self.starts) - window + 1), dtype=np.uint64)
        for k in range(window):
            total = total * _BASE + words[k : len(total) + k]
        self.hashes, self.first, self.which = np.unique(mix(total[self.windows]), return_index=True, return_inverse=True)

    def owners(self) -> np.ndarray:
        """For each distinct window the id of the text in which it comes first."""
        ids = np.array([_FIRST if i is None else i for i in self.ids], dtype=np.int64)
        return ids[np.searchsorted(self.bounds, self.windows[self.first], side="right") - 1]

    def range_bounds(self, ranges: int) -> np.ndarray:
        """Where each of ``ranges`` (a power of two) equal ranges begins in the sorted hashes."""
        firsts = np.arange(ranges, dtype=np.uint64) << np.uint64(65 - ranges.bit_length()) if ranges > 1 else np.zeros(1, dtype=np.uint64)
        return np.r_[np.searchsorted(self.hashes, firsts), len(self.hashes)]

    def words(self, start: int, end: int) -> bytes:
        """The words from ``start`` to ``end``, parted by single spaces and packed."""
        return zlib.compress(b" ".join(self.data[self.starts[start] : self.ends[end - 1]].split()), 1)


def _window_hashes(blocks: DataFrame, window: int, ranges: int) -> DataFrame:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row, window)
                bounds, owners = block.range_bounds(ranges), block.owners()
                held = np.flatnonzero(np.diff(bounds)).tolist()
                hashes, ids = ([_planes(values[bounds[r] : bounds[r + 1]]) for r in held] for values in (block.hashes, owners))
                columns = [pa.array(held, pa.int64()), pa.array([block.number] * len(held), pa.int64()), pa.array(hashes, pa.binary()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["range", "block", "hashes", "owners"])

    return blocks.mapInArrow(send, "range bigint, block bigint, hashes binary, owners binary")


def _first_places(group: pa.Table) -> pa.Table:
    """For each block, which of its entries in this range other blocks hold too (a bit each), and which of ``others`` has each first."""
    group = group.sort_by("block")
    blocks = group.column("block").to_numpy()
    hashes = [_from_planes(h, np.uint64) for h in group.column("hashes").to_pylist()]
    sizes = np.array([len(h) for h in hashes])
    owners = np.concatenate([_from_planes(o, np.int64) for o in group.column("owners").to_pylist()])
    every = np.concatenate(hashes)
    order = np.argsort(every, kind="stable")
    begins = np.flatnonzero(np.r_[True, every[order[1:]] != every[order[:-1]]])
    lengths = np.diff(np.r_[begins, len(every)])
    begins, lengths = begins[lengths > 1], lengths[lengths > 1]
    # entries that stand in several blocks, hash by hash; the smallest id comes first, then the lowest block
    set_of = np.repeat(np.arange(len(begins)), lengths)
    shared = order[np.arange(len(set_of)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(begins, lengths)]
    shared = shared[np.lexsort((shared, owners[shared], set_of))]
    block_at = np.repeat(np.arange(len(blocks)), sizes)[shared]
    first = block_at[np.repeat(np.cumsum(lengths) - lengths, lengths)]
    entry = shared - (np.cumsum(sizes) - sizes)[block_at]
    by_block = np.lexsort((entry, block_at))
    block_at, entry, first = block_at[by_block], entry[by_block], first[by_block]
    held, cuts = np.unique(block_at, return_index=True)
    rows = []
    for at, a, b in zip(held.tolist(), cuts, np.r_[cuts, len(entry)][1:], strict=True):
        shared = np.zeros(sizes[at], dtype=np.uint8)
        shared[entry[a:b]] = 1
        others, which = np.unique(first[a:b], return_inverse=True)
        rows.append((blocks[at], group.column("range")[0].as_py(), np.packbits(shared).tobytes(), blocks[others], _planes(which.astype(np.uint32))))
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    types = pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["block", "range", "shared", "others", "first"])


def _stretches(at: np.ndarray, key: np.ndarray, window: int) -> Iterator[tuple[int, int, int]]:
    """Windows that start at consecutive words and have one key, as (start, end, key)."""
    if len(at):
        cuts = np.flatnonzero((np.diff(at) != 1) | (np.diff(key) != 0)) + 1
        for a, b in zip(np.r_[0, cuts].tolist(), np.r_[cuts, len(at)].tolist(), strict=True):
            yield int(at[a]), int(at[b - 1]) + window, int(key[a])


def _passages(blocks: DataFrame, places: DataFrame, window: int, ranges: int) -> DataFrame:
    """Per first block the passages that return later (``place`` is null), and the later stretches with their places."""

    def cut(own: pa.Table, told: pa.Table) -> pa.Table:
        rows = []
        if len(own):
            block = _Block(own.to_pylist()[0], window)
            bounds, first = block.range_bounds(ranges), np.full(len(block.hashes), -1, dtype=np.int64)
            for r, shared, others, which in zip(*(told.column(c).to_pylist() for c in ("range", "shared", "others", "first")), strict=True):
                entries = np.flatnonzero(np.unpackbits(np.frombuffer(shared, np.uint8)))
                first[bounds[r] + entries] = np.array(others)[_from_planes(which, np.uint32)]
            again = block.first[block.which] != np.arange(len(block.windows))  # repeated in this very block
            first[np.unique(block.which[again & (first[block.which] < 0)])] = block.number
            first = first[block.which]
            source = (first == block.number) & ~again
            later = (first >= 0) & ~source
            rows += [(block.number, None, None, block.words(a, b)) for a, b, _ in _stretches(block.windows[source], first[source], window)]
            same: dict[tuple[int, bytes], list[int]] = {}
            for a, b, key in _stretches(block.windows[later], first[later], window):
                same.setdefault((key, block.words(a, b)), []).append(a)
            rows += [(key, block.number, at, words) for (key, words), at in same.items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        types = pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["first", "block", "at", "words"])

    return blocks.groupBy("block").cogroup(places.groupBy("block")).applyInArrow(cut, "first bigint, block bigint, at array<bigint>, words binary")


def _known(passages: DataFrame, window: int) -> DataFrame:
    """Per distinct stretch the spans that the automaton of its first block knows."""

    def match(sources: pa.Table, stretches: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton(zlib.decompress(words).split(b" ") for words in sources.column("words").to_pylist()) if len(stretches) else None
        spans = [[{"start": a, "end": b} for a, b in automaton.known_spans(zlib.decompress(words).split(b" "), window)] for words in stretches.column("words").to_pylist()]
        spans = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return pa.table([stretches.column("first"), stretches.column("digest"), spans], ["first", "digest", "spans"])

    sources = passages.where("block is null").select("first", "words")
    asked = passages.where("block is not null").groupBy("first", "digest").agg(F.first("words").alias("words"))
    schema = "first bigint, digest string, spans array<struct<start: bigint, end: bigint>>"
    return sources.groupBy("first").cogroup(asked.groupBy("first")).applyInArrow(match, schema)


def _removed(blocks: DataFrame, known: DataFrame) -> DataFrame:
    def remove(own: pa.Table, known: pa.Table) -> pa.Table:
        ids, n_words, n_removed, texts = [], [], [], []
        for row in own.to_pylist():
            at, words = 0, []
            data = pa.decompress(row["data"], sum(row["sizes"]), "zstd", asbytes=True) if any(row["sizes"]) else b""
            for size in row["sizes"]:
                words.append(data[at : at + size].split())
                at += size
            bounds = np.cumsum([0, *map(len, words)])
            kept = np.ones(int(bounds[-1]), dtype=bool)
            for places, spans in zip(known.column("at").to_pylist(), known.column("spans").to_pylist(), strict=True):
                for place in places:
                    for span in spans:
                        kept[place + span["start"] : place + span["end"]] = False
            for doc, a, b in zip(words, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                left = kept[a:b]
                n_words.append(b - a)
                n_removed.append(b - a - int(left.sum()))
                texts.append(b" ".join(doc if left.all() else [doc[i] for i in np.flatnonzero(left).tolist()]).decode())
            ids += row["ids"]
        columns = (ids, pa.int64()), (n_words, pa.int64()), (n_removed, pa.int64()), (texts, pa.string())
        return pa.table([pa.array(c, t) for c, t in columns], ["doc_id", "n_words", "n_removed", "text"])

    schema = "doc_id bigint, n_words bigint, n_removed bigint, text string"
    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(remove, schema)


def without_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and text (the words that are left, parted by spaces)."""
    blocks = stored(text_blocks(docs, id_col, text_col, block_bytes), "text-blocks")
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    ranges = 1 << (size // 6 // RANGE_WINDOWS).bit_length()
    hashes = _window_hashes(blocks, window, ranges)
    places = hashes.groupBy("range").applyInArrow(_first_places, "block bigint, range bigint, shared binary, others array<bigint>, first binary")
    passages = _passages(blocks, places, window, ranges).withColumn("digest", F.sha2("words", 256))
    passages = stored(passages, "passages")
    known = passages.where("block is not null").select("first", "digest", "block", "at").join(_known(passages, window), ["first", "digest"])
    return _removed(blocks, known.select("block", "at", "spans"))
