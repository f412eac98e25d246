"""Passages of a benchmark in a corpus, also where they were slightly edited.

An item is cut at word starts into pieces of at least 12 bytes. Its error budget
is one less than its pieces, about one edit in 16 bytes. A copy within the budget
leaves at least one piece intact, so every copy holds an exact piece, whatever
was edited. Pieces are found by the first twelve bytes at each word of a text, as
one vectorised lookup; around a hit, Myers' bit-parallel algorithm gives the
least edit distance between the item and any part of the text.

Scripts written without spaces, such as Chinese or Thai, are cut at characters:
each is a word of its own, so items are found in the middle of a sentence, too.
Case and punctuation don't count; distances are in UTF-8 bytes of the remaining
words. The index of the items is sent to all tasks, so items are taken in blocks
of at most ``BLOCK_BYTES``, one pass over the corpus for each block.

Defined cases: items and texts without words (or null) match nothing; an item
shorter than a piece must occur exactly; repeated items are found each by its
id; an empty table on either side gives no matches. Other columns are kept or
ignored as stated below.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinledger.llm.words import _WORD, byte_slices, text_array

PIECE_BYTES = 12
BLOCK_BYTES = 4_000_000
_SPACE = 32
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def spaced_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Lower-case words, each after one space: (index of the first text, bytes, text offsets into them)."""
    nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    lower = pc.replace_substring_regex(pc.utf8_lower(text_array(column)), _UNSPACED, r" \1 ")
    texts = pc.binary_join_element_wise(nothing, lower, space)
    for first, data, offsets in byte_slices(texts):
        is_word = _WORD[data]
        kept = is_word.copy()
        kept[1:] |= is_word[:-1]
        kept[offsets[:-1]] = True
        before = np.r_[0, np.cumsum(kept)]
        yield first, np.where(is_word, data, _SPACE).astype(np.uint8)[kept], before[offsets]


def pieces(item: bytes) -> list[tuple[int, int]]:
    """Bounds of the pieces of an item, each from a space to before another one."""
    cuts = [0]
    for at in (i for i, c in enumerate(item) if c == _SPACE):
        if at - cuts[-1] >= PIECE_BYTES and len(item) - at >= PIECE_BYTES:
            cuts.append(at)
    return list(zip(cuts, [*cuts[1:], len(item)], strict=True))


def least_distance(item: bytes, text: bytes) -> int:
    """The least edit distance between ``item`` and any part of ``text`` (Myers 1999)."""
    places: dict[int, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = distance
    for c in text:
        same = places.get(c, 0)
        vertical = same | down
        horizontal = (((same & up) + up) ^ up) | same
        more, less = down | (full & ~(horizontal | up)), up & horizontal
        if more & last:
            distance += 1
        elif less & last:
            distance -= 1
            best = min(best, distance)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | (full & ~(vertical | more)), more & vertical
    return best


def _heads(data: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    """One number for the first ``size`` bytes at each of ``words``."""
    padded = np.r_[data, np.zeros(PIECE_BYTES, dtype=np.uint8)]
    eight = np.ndarray(len(data) + PIECE_BYTES - 7, dtype="<u8", buffer=padded, strides=(1,))
    if size <= 8:
        return eight[words] & np.uint64((1 << 8 * size) - 1)
    return eight[words] * np.uint64(0x9E3779B97F4A7C15) + (eight[words + 4] << np.uint64(8 * (PIECE_BYTES - size)))


class PassageIndex:
    """Finds the items ``(item_id, text)`` in texts."""

    def __init__(self, items: Iterable[tuple[int, str | None]]):
        ids, texts = [], []
        for item_id, text in items:
            ids.append(item_id)
            texts.append(text)
        self.items: list[tuple[int, bytes, int]] = []
        found: list[tuple[int, int, int, int, int]] = []  # head, bytes in it, item, bounds of the piece
        for first, data, offsets in spaced_words(pa.array(texts, pa.large_string())):
            for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                item = data[a:b].tobytes().rstrip()
                item = b" " + item.lstrip() if item.strip() else b""
                if item:
                    parts = pieces(item)
                    for start, end in parts:
                        size = min(PIECE_BYTES, end - start)
                        head = _heads(np.frombuffer(item[start:end], np.uint8), np.zeros(1, np.int64), size)
                        found.append((int(head[0]), size, len(self.items), start, end))
                    self.items.append((ids[first + k], item, len(parts) - 1))
        self.lookups = []
        for size in sorted({f[1] for f in found}):
            own = sorted((f[0], *f[2:]) for f in found if f[1] == size)
            heads = np.array([f[0] for f in own], dtype=np.uint64)
            seen = np.zeros(1 << 20, dtype=bool)
            seen[self._slot(heads)] = True
            self.lookups.append((size, heads, np.packbits(seen), own))

    @staticmethod
    def _slot(heads: np.ndarray) -> np.ndarray:
        return ((heads * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def search(self, column: pa.Array) -> list[list[tuple[int, int]]]:
        """For each text the items within their budgets: (item_id, distance), by item."""
        found: list[dict[int, int]] = [{} for _ in range(len(column))]
        lookups = [(size, known, np.unpackbits(seen).view(bool), own) for size, known, seen, own in self.lookups]
        for first, data, offsets in spaced_words(column) if lookups else ():
            words = np.flatnonzero(data == _SPACE)
            for size, known, seen, own in lookups:
                heads = _heads(data, words, size)
                hits = np.flatnonzero(seen[self._slot(heads)])
                lows, highs = np.searchsorted(known, heads[hits]), np.searchsorted(known, heads[hits], side="right")
                for hit, low, high in zip(hits[lows < highs], lows[lows < highs], highs[lows < highs], strict=True):
                    at = int(words[hit])
                    text = int(np.searchsorted(offsets, at, side="right")) - 1
                    for _, item, start, end in own[low:high]:
                        self._verify(found[first + text], data, int(offsets[text]), int(offsets[text + 1]), at, item, start, end)
        return [sorted((self.items[i][0], d) for i, d in f.items() if d <= self.items[i][2]) for f in found]

    def _verify(self, found: dict[int, int], data: np.ndarray, low: int, high: int, at: int, number: int, start: int, end: int) -> None:
        _, item, budget = self.items[number]
        if found.get(number) == 0:
            return
        if data[at : min(high, at + end - start)].tobytes() != item[start:end]:
            return
        begin = at - start
        if begin >= low and data[begin : min(high, begin + len(item))].tobytes() == item:
            found[number] = 0
            return
        window = data[max(low, begin - budget) : min(high, begin + len(item) + budget)].tobytes()
        found[number] = min(found.get(number, len(item)), least_distance(item, window))


def indexes(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[PassageIndex]:
    """Indexes of the benchmark's items (item_id, text), each of a bounded size."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len((row.text or "").encode())
        if size >= block_bytes:
            yield PassageIndex(block)
            block, size = [], 0
    if block:
        yield PassageIndex(block)


def find_passages(docs: DataFrame, items: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document and item found in it: doc_id, item_id, distance."""

    def matches(index: PassageIndex) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(d, *m) for d, found in zip(batch.column(0).to_pylist(), index.search(batch.column(1)), strict=True) for m in found]
                columns = zip(*rows, strict=True) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "distance"])

        texts = docs.select(F.col("doc_id").cast("long"), "text")
        return texts.mapInArrow(search, "doc_id bigint, item_id bigint, distance bigint")

    found = docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, distance bigint")
    for index in indexes(items, block_bytes):
        found = found.unionByName(matches(index))
    return found


def without_passages(docs: DataFrame, items: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents, with all their columns, in which no item was found."""
    text = docs.columns.index("text")

    def clean(index: PassageIndex, kept: DataFrame) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not found for found in index.search(batch.column(text))], pa.bool_()))

        return kept.mapInArrow(keep, kept.schema)

    for index in indexes(items, block_bytes):
        docs = clean(index, docs)
    return docs
