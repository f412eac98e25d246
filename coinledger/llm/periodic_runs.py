"""Periodic runs of words in texts, such as a line or a phrase repeated many times in a row.

A run is a longest stretch in which each word equals the one ``period`` words
earlier, at least two periods and ``min_words`` long. Its last two periods are a
square whose halves are followed by different words. Such squares are found on
an enhanced suffix array: in each interval of suffixes that share exactly
``depth`` words, the suffixes outside the interval's largest child look up the
rank of the position ``depth`` words to either side, and a rank in another child
makes a square of that period. Looking only at the smaller children keeps the
work at n log n; no tree is built. A square is then rotated to the left as far as
it goes, which gives the whole run.

Many texts share one array: the same word counts as another symbol in each text,
so no suffix matches beyond its own text. Texts in which no stretch of
``min_words / 2`` words occurs twice hold no run and are left out.

Defined cases: words are parted by ASCII white space; null and empty texts have no
runs and collapse to an empty text; rows that share an id are treated apart; a
text of any length is one row of one task; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinledger.llm.words import mix

MIN_WORDS = 12
GROUP_BYTES = 1 << 22
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class _Numbers(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``text`` in order, and the rank of each position, by doubling the compared length."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    slots, rank, key = np.arange(n), np.zeros(n, dtype=np.int64), text[order]
    length = 0
    while len(slots):
        new = np.r_[True, key[1:] != key[:-1]]
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        slots = slots[~(new & np.r_[new[1:], True])]
        length = 2 * length or 1
        at = order[slots]
        after = np.where(at + length < n, rank[np.minimum(at + length, n - 1)] + 1, 0)
        key = rank[at] << 32 | after
        by_key = np.argsort(key, kind="stable")
        order[slots], key = at[by_key], key[by_key]
    return order, rank


def shared_lengths(text: np.ndarray, order: np.ndarray, rank: np.ndarray) -> list[int]:
    """For each suffix in order, how many words it shares with the one before it."""
    words, before, ranks = [*text.tolist(), -1], order.tolist(), rank.tolist()
    shared, same = [0] * len(before), 0
    for i, r in enumerate(ranks):
        if r == 0:
            same = 0
            continue
        j = before[r - 1]
        while words[i + same] == words[j + same]:
            same += 1
        shared[r] = same
        same -= same > 0
    return shared


def _smaller_children(shared: list[int]) -> np.ndarray:
    """Rows (child from, child to, interval from, interval to, depth) of all but the largest child of every interval."""
    found: list[tuple[int, int, int, int, int]] = []
    depths, children = [0], [[]]  # open intervals, and where their children start
    for slot, same in enumerate([*shared[1:], 0]):
        start = slot
        while depths[-1] > same:
            depth, starts = depths.pop(), children.pop()
            starts.append(start)
            ends = [*starts[1:], slot + 1]
            largest = max(range(len(starts)), key=lambda c: ends[c] - starts[c])
            found += [(starts[c], ends[c], starts[0], slot + 1, depth) for c in range(len(starts)) if c != largest]
            start = starts[0]
        if depths[-1] < same:
            depths.append(same)
            children.append([start])
        elif same:
            children[-1].append(start)
    return np.array(found, dtype=np.int64).reshape(-1, 5)


def branching_squares(text: np.ndarray) -> np.ndarray:
    """Rows (end, period) of all squares whose halves are followed by different words."""
    order, rank = suffix_array(text)
    child = _smaller_children(shared_lengths(text, order, rank))
    sizes = child[:, 1] - child[:, 0]
    row = np.repeat(np.arange(len(child)), sizes)
    at = order[np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + child[row, 0]]
    depth, found = child[row, 4], []
    for first, other in ((at, at + depth), (at - depth, at - depth)):
        r = rank[np.clip(other, 0, len(text) - 1)]
        inside = (other >= 0) & (other < len(text)) & (r >= child[row, 2]) & (r < child[row, 3])
        inside &= (r < child[row, 0]) | (r >= child[row, 1])
        found.append(np.stack([first + 2 * depth, depth], axis=1)[inside])
    return np.unique(np.concatenate(found), axis=0)


def _rotated(text: np.ndarray, start: int, period: int) -> int:
    """Where the run that holds the square at ``start`` begins."""
    step = 32
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(text[low:start] != text[low + period : start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, 2 * step
    return 0


def find_runs(text: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """All runs in an array of symbols as (start, length, period), in order."""
    runs, end, known = [], -1, []
    for stop, period in branching_squares(text).tolist():
        if stop != end:
            end, known = stop, []
        # a square inside a run of a shorter period only repeats that period
        if any(stop - 2 * period >= start for start in known):
            continue
        known.append(_rotated(text, stop - 2 * period, period))
        if stop - known[-1] >= min_words:
            runs.append((known[-1], stop - known[-1], period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _recurring(symbols: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """The texts in which some stretch of ``size`` words may occur twice."""
    if len(symbols) <= size:
        return owner[:0]
    n = len(symbols) - size + 1
    stretch = owner[:n].astype(np.uint64)
    for k in range(size):
        stretch = mix(stretch + symbols[k : n + k].astype(np.uint64))
    order = np.flatnonzero(owner[:n] == owner[size - 1 :])
    order = order[np.argsort(stretch[order], kind="stable")]
    return np.unique(owner[order[1:][stretch[order[1:]] == stretch[order[:-1]]]])


def runs_of_texts(texts: list[list[bytes]], min_words: int = MIN_WORDS) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words."""
    lengths, numbers = np.array([len(words) for words in texts], dtype=np.int64), _Numbers()
    symbols = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(lengths.sum()))
    owner = np.repeat(np.arange(len(texts)), lengths)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    some = _recurring(symbols, owner, (min_words + 1) // 2)
    inside = np.isin(owner, some)
    starts = np.cumsum(lengths[some]) - lengths[some]
    joined = np.unique(owner[inside] << 32 | symbols[inside], return_inverse=True)[1]
    for start, length, period in find_runs(joined, min_words) if len(joined) else []:
        which = int(np.searchsorted(starts, start, side="right")) - 1
        found[some[which]].append((start - int(starts[which]), length, period))
    return found


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces; of each run only the first period stays."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Per document its id, ``runs`` (start word, length and period, in order) and the ``collapsed`` text."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < len(batch):
                end, size, texts = at, 0, []
                while end < len(batch) and size < GROUP_BYTES:
                    text = (batch.column(1)[end].as_py() or "").encode()
                    texts.append(text.split())
                    end, size = end + 1, size + len(text)
                runs = runs_of_texts(texts, min_words)
                rows = [[{"start": a, "length": n, "period": p} for a, n, p in r] for r in runs]
                short = pa.array([collapsed(w, r).decode() for w, r in zip(texts, runs, strict=True)], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0)[at:end], pa.array(rows, RUNS), short], ["doc_id", "runs", "collapsed"])
                at = end

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(search, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
