"""Phrases whose words occur together far more often than chance: collocations of each language.

Texts become blocks of word numbers. A frequent phrase of ``k + 1`` words is a pair
of frequent phrases of ``k`` words that overlap in all but one word, so every
length is counted in the same way, as pairs of numbers packed into one key:

1. each block counts its words, then its pairs; pairs in counting quotient filters,
   one for each range of permuted keys;
2. the filters of a range meet in one task, which merges them, keeps the pairs that
   occur at least ``least`` times, numbers them, and tells every block which of its
   entries these are;
3. blocks replace their pairs by these numbers. Whatever is no part of a frequent
   phrase is dropped, so longer phrases cost less and less.

All counts are exact. Nothing is broadcast, and a pair that is very common in the
corpus has only one entry for each block. A phrase carries the counts of its
beginnings and ends, by which it is scored.

Defined cases: a null or empty text has no words; a null language is ``und``; ids
are not read, so repeated rows count again; where no phrase is frequent, as in an
empty table, there are no rows. More than about four billion frequent phrases of
one length raise an error: ask for a larger ``least``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinledger.llm.quotient_filter import merge, pack, permute, restore, unpack
from coinledger.llm.storage import stored

LEAST = 100
LONGEST = 5
TOP = 2000
BLOCK_BYTES = 1 << 23
RANGE_SYMBOLS = 1 << 21
RANGE_WORDS = 1 << 20

# of a block: a range of keys, and its entries in it that are frequent, with their numbers
Answers = Iterable[tuple[int, np.ndarray, np.ndarray]]

_STOPS = b".,;:!?\n\v\f\r"
_TO_STOP = bytes.maketrans(_STOPS, b"." * len(_STOPS))


class _Numbers(dict):
    """Numbers words in the order in which they are first seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _parts(data: bytes, limit: int) -> Iterator[bytes]:
    """Text in parts of about ``limit`` bytes, cut at stops only."""
    at = 0
    while at < len(data):
        end = data.find(b".", at + limit)
        end = len(data) if end < 0 else end
        yield data[at:end]
        at = end


def word_blocks(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Blocks of texts of one language: its distinct words with their counts, and all words as numbers of these (0: a stop)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for lang in sorted(set(langs)):
                texts = batch.column(1).filter(pa.array([name == lang for name in langs]))
                data = b".".join((t.as_py() or "").encode() for t in texts).lower().translate(_TO_STOP)
                for part in _parts(data, block_bytes):
                    numbers = _Numbers({b".": 0})
                    found = part.replace(b".", b" . ").split()
                    symbols = np.fromiter(map(numbers.__getitem__, found), np.uint32, len(found))
                    counts = np.bincount(symbols, minlength=len(numbers))[1:]
                    words = pa.array([[w.decode() for w in numbers][1:]], pa.list_(pa.string()))
                    columns = [pa.array([block]), pa.array([lang]), words, pa.array([counts.tolist()], pa.list_(pa.int64())), pa.array([symbols.tobytes()])]
                    yield pa.RecordBatch.from_arrays(columns, ["block", "lang", "words", "counts", "symbols"])
                    block += 1

    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    return rows.mapInArrow(split, "block bigint, lang string, words array<string>, counts array<bigint>, symbols binary")


def _without_gaps(symbols: np.ndarray) -> np.ndarray:
    """The symbols with each run of zeros cut to one."""
    return symbols[(symbols != 0) | np.r_[False, symbols[:-1] != 0]]


def _pairs(symbols: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where two numbered neighbours start, and their permuted keys of ``2 * bits`` bits."""
    at = np.flatnonzero((symbols[:-1] != 0) & (symbols[1:] != 0))
    keys = symbols[at].astype(np.uint64) << np.uint64(bits) | symbols[at + 1].astype(np.uint64)
    return at, permute(keys, 2 * bits)


def _range_bounds(places: np.ndarray, ranges: int, bits: int) -> np.ndarray:
    """Where each of ``ranges`` (a power of two) equal ranges of keys begins in sorted places."""
    firsts = np.arange(ranges, dtype=np.uint64) << np.uint64(2 * bits - ranges.bit_length() + 1)
    return np.r_[np.searchsorted(places, firsts), len(places)]


def _counted(blocks: DataFrame, bits: int, ranges: int) -> DataFrame:
    """The counting quotient filters of each block, one for each range of keys that it holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, symbols in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                places, counts = np.unique(_pairs(np.frombuffer(symbols, np.uint32), bits)[1], return_counts=True)
                bounds = _range_bounds(places, ranges, bits)
                held = np.flatnonzero(np.diff(bounds)).tolist()
                packed = [pack(places[bounds[r] : bounds[r + 1]], counts[bounds[r] : bounds[r + 1]], 2 * bits) for r in held]
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array([block] * len(held), pa.int64()), pa.array(packed, pa.binary())], ["range", "block", "filter"])

    return blocks.select("block", "symbols").mapInArrow(count, "range bigint, block bigint, filter binary")


def _frequent(counted: DataFrame, bits: int, ranges: int, least: int) -> DataFrame:
    """Merged filters: frequent pairs (``block`` is null), and for each block which of its entries they are."""
    lists = pa.list_(pa.int64())
    names = ["block", "range", "entry", "id", "first", "second", "count"]

    def merged(group: pa.Table) -> pa.Table:
        filters = [unpack(data) for data in group.column("filter").to_pylist()]
        places, counts, which = merge(filters)
        often = counts >= least
        key_range = group.column("range")[0].as_py()
        ids = np.where(often, np.cumsum(often) * ranges + key_range, 0)
        keys = restore(places[often], 2 * bits)
        first, second = keys >> np.uint64(bits), keys & np.uint64((1 << bits) - 1)
        rows = [(None, key_range, None, ids[often], first, second, counts[often])] if often.any() else []
        at = 0
        for block, (entries, _) in zip(group.column("block").to_pylist(), filters, strict=True):
            own = ids[which[at : at + len(entries)]]
            at += len(entries)
            if own.any():
                rows.append((block, key_range, np.flatnonzero(own), own[own != 0], None, None, None))
        types = pa.int64(), pa.int64(), lists, lists, lists, lists, lists
        return pa.table([pa.array([row[c] for row in rows], t) for c, t in enumerate(types)], names)

    schema = "block bigint, range bigint, entry array<bigint>, id array<bigint>, first array<bigint>, second array<bigint>, count array<bigint>"
    return counted.groupBy("range").applyInArrow(merged, schema)


def _renumbered(blocks: DataFrame, frequent: DataFrame, number: Callable[[np.ndarray, Answers], np.ndarray]) -> DataFrame:
    """The symbols of each block replaced by what ``number`` makes of them and the frequent entries of the block."""

    def replace(block: pa.Table, answers: pa.Table) -> pa.Table:
        done = []
        if len(block) and len(answers):
            told = zip(answers.column("range").to_pylist(), *([a.values.to_numpy() for a in answers.column(c)] for c in ("entry", "id")), strict=True)
            symbols = number(np.frombuffer(block.column("symbols")[0].as_py(), np.uint32), told)
            done = [(block.column("block")[0].as_py(), _without_gaps(symbols).tobytes())]
        return pa.table([pa.array([row[c] for row in done], t) for c, t in enumerate((pa.int64(), pa.binary()))], ["block", "symbols"])

    answers = frequent.where("block is not null").select("block", "range", "entry", "id")
    return blocks.select("block", "symbols").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(replace, "block bigint, symbols binary")


def _frequent_words(blocks: DataFrame, ranges: int, least: int) -> DataFrame:
    """Frequent words with their language and count (``block`` is null), and for each block which of its words they are."""
    lists, texts = pa.list_(pa.int64()), pa.list_(pa.string())
    names = ["block", "range", "entry", "id", "lang", "phrase", "count"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lang, words, counts in zip(*(batch.column(c) for c in range(4)), strict=True):
                words, counts = words.values, counts.values.to_numpy()
                which = np.array([crc32(w) % ranges for w in words.cast(pa.binary()).to_pylist()], dtype=np.int64)
                order = np.argsort(which, kind="stable")
                held, cuts = np.unique(which[order], return_index=True)
                parts = np.split(order, cuts[1:])
                columns = [held, [block.as_py()] * len(held), [lang.as_py()] * len(held), [words.take(pa.array(p)) for p in parts], [counts[p] for p in parts], parts]
                types = pa.int64(), pa.int64(), pa.string(), texts, lists, lists
                if len(held):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["range", "block", "lang", "words", "counts", "at"])

    def merged(group: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(group.column("words")).to_numpy()
        langs = group.column("lang").take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
        # a word holds no space, so the first one parts it from its language
        keys = pc.binary_join_element_wise(pc.list_flatten(group.column("words")), langs, " ").combine_chunks().dictionary_encode()
        which, counts = keys.indices.to_numpy(), np.zeros(len(keys.dictionary), dtype=np.int64)
        np.add.at(counts, which, pc.list_flatten(group.column("counts")).to_numpy())
        often, key_range = counts >= least, group.column("range")[0].as_py()
        ids = np.where(often, np.cumsum(often) * ranges + key_range, 0)
        phrases = [key.split(" ", 1) for key in keys.dictionary.filter(pa.array(often)).to_pylist()]
        rows = [(None, key_range, None, ids[often], [p[1] for p in phrases], [p[0] for p in phrases], counts[often])] if phrases else []
        ends = np.cumsum(sizes)
        for block, at, end in zip(group.column("block").to_pylist(), group.column("at"), ends, strict=True):
            own = ids[which[end - len(at) : end]]
            if own.any():
                rows.append((block, key_range, at.values.to_numpy()[own != 0], own[own != 0], None, None, None))
        types = pa.int64(), pa.int64(), lists, lists, texts, texts, lists
        return pa.table([pa.array([row[c] for row in rows], t) for c, t in enumerate(types)], names)

    dealt = blocks.select("block", "lang", "words", "counts").mapInArrow(deal, "range bigint, block bigint, lang string, words array<string>, counts array<bigint>, at array<bigint>")
    schema = "block bigint, range bigint, entry array<bigint>, id array<bigint>, lang array<string>, phrase array<string>, count array<bigint>"
    return dealt.groupBy("range").applyInArrow(merged, schema)


def _as_frequent_words(blocks: DataFrame, frequent: DataFrame) -> DataFrame:
    """Blocks whose symbols are the numbers of frequent words."""

    def number(symbols: np.ndarray, answers: Answers) -> np.ndarray:
        ids = np.zeros(int(symbols.max(initial=0)) + 1, dtype=np.uint32)
        for _, entry, id_ in answers:
            ids[entry + 1] = id_
        return ids[symbols]

    return _renumbered(blocks, frequent, number)


def _as_frequent_pairs(blocks: DataFrame, frequent: DataFrame, bits: int, ranges: int) -> DataFrame:
    """Blocks whose symbols are the numbers of the frequent pairs that start at each place."""

    def number(symbols: np.ndarray, answers: Answers) -> np.ndarray:
        at, keys = _pairs(symbols, bits)
        places, which = np.unique(keys, return_inverse=True)
        bounds, ids = _range_bounds(places, ranges, bits), np.zeros(len(places), dtype=np.uint32)
        for r, entry, id_ in answers:
            ids[bounds[r] + entry] = id_
        longer = np.zeros(len(symbols), dtype=np.uint32)
        longer[at] = ids[which]
        return longer

    return _renumbered(blocks, frequent, number)


def _phrases(frequent: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent pairs as phrases, with the counts of all their beginnings and ends, shortest first."""
    pairs = frequent.where("block is null").select(F.explode(F.arrays_zip("id", "first", "second", "count")).alias("p")).select("p.*")
    first = shorter.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("head"), "starts")
    second = shorter.select(F.col("id").alias("second"), F.substring_index("phrase", " ", -1).alias("last"), "ends")
    own = F.array("count")
    return pairs.join(first, "first").join(second, "second").select(
        "id", "lang", F.concat_ws(" ", "head", "last").alias("phrase"), "count",
        F.concat("starts", own).alias("starts"), F.concat("ends", own).alias("ends"), "first", "second",
    )


def _weakest_cut(words: int) -> Column:
    """The score, place, and part counts of the cut at which a phrase holds together least."""
    cuts = []
    for k in range(1, words):
        first, rest = F.get("starts", F.lit(k - 1)), F.get("ends", F.lit(words - k - 1))
        wide = "decimal(19,0)"
        score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * F.col("count").cast("decimal(15,0)") * F.col("n").cast(wide), first.cast(wide) * rest.cast(wide))
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), first.alias("l"), rest.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(
    docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP, lang_col: str = "lang", text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Each language's ``top`` phrases: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``n`` all words of the language, and ``l`` and ``r`` the
    two parts at the cut with the lowest score ``1000 * a * n / (l * r)``. A phrase
    that only occurs inside one longer phrase is left out.
    """
    read = stored(word_blocks(docs, lang_col, text_col, block_bytes), "word-blocks")
    entries = read.agg(F.sum(F.size("words"))).first()[0] or 0
    words = stored(_frequent_words(read, 1 << (entries // RANGE_WORDS).bit_length(), least), "frequent-words")
    shorter = words.where("block is null").select(F.explode(F.arrays_zip("id", "lang", "phrase", "count")).alias("w")).select("w.*")
    shorter = shorter.select("*", F.array("count").alias("starts"), F.array("count").alias("ends"))
    totals = read.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    blocks = stored(_as_frequent_words(read, words), "phrase-blocks")
    lengths = []
    for size in range(2, longest + 1):
        largest = shorter.agg(F.max("id")).first()[0] or 0
        if largest >= 1 << 32:
            raise ValueError(f"more frequent phrases of {size - 1} words than can be numbered: count only phrases that occur more than {least} times")
        symbols = blocks.agg(F.sum(F.length("symbols"))).first()[0] or 0
        bits, ranges = max(8, -(-largest.bit_length() // 4) * 4), 1 << (symbols // 4 // RANGE_SYMBOLS).bit_length()
        frequent = stored(_frequent(_counted(blocks, bits, ranges), bits, ranges, least), "frequent-pairs")
        shorter = stored(_phrases(frequent, shorter), "phrases")
        lengths.append(shorter)
        if size < longest:
            blocks = stored(_as_frequent_pairs(blocks, frequent, bits, ranges), "phrase-blocks")

    scored = []
    for size, phrases in enumerate(lengths, 2):
        if size < longest:
            longer = lengths[size - 1]
            around = longer.select(F.explode(F.array("first", "second")).alias("id"), F.col("count").alias("around")).groupBy("id").agg(F.max("around").alias("around"))
            phrases = phrases.join(around, "id", "left").where("around is null or around < count")
        scored.append(phrases.join(totals, "lang").select("lang", "phrase", "count", "n", _weakest_cut(size).alias("cut")))
    found = scored[0]
    for more in scored[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("count").desc(), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "n", "cut.score"
    )
