"""SentencePiece BPE with seeded merge dropout: varied segmentations that decode without loss.

A word starts as its characters. Of all neighbours that form a known piece, the
best-scored pair is merged first, until none is left. With dropout, a hash of the
seed, the document, the word's position and the candidate's place in the word
decides whether a merge is skipped: every occurrence of a word is drawn anew, and a
seed always gives the same segmentation. Pieces never reach across the space
before a word, so each distinct word is merged once without dropout, and again
only where an occurrence skips one of those merges. Many words are segmented at once, one merge in each at a time; a long run
without spaces keeps its candidates on a heap instead, so its cost stays nearly
linear in its length.

Characters unknown to the model, and its own space mark where a text holds it,
become byte pieces, so every text decodes to itself.

Defined cases: a null or empty text has no pieces; texts with a null id
share their draws; an empty table gives no rows. Other columns are kept.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from copy import copy
from functools import cached_property
from hashlib import blake2b
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

from coinledger.llm.words import mix, mix_one

DROPOUT = 0.1
REMEMBER = 150_000
GROUP_CHARS = 1 << 18
LONG_WORD = 100
_MARK = "▁"
_NEVER = np.iinfo(np.int32).max
_GONE = -(1 << 30)  # no symbol: its place was merged into the one before
_RUNS = re.compile(" +[^ ]*")


class PieceModel:
    """Pieces and merges of a SentencePiece BPE model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        n = sp.vocab_size()
        plain = [i for i in range(n) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        ids = {sp.id_to_piece(i): i for i in plain}
        self.bytes = {int(sp.id_to_piece(i)[3:-1], 16): i for i in range(n) if sp.is_byte(i)}
        self.text = [b""] * n
        for piece, i in ids.items():
            self.text[i] = piece.replace(_MARK, " ").encode()
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])
        # unknown characters stand as negative numbers until all is merged
        self.chars = -1 - np.arange(0x110000)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.chars[ord(" " if piece == _MARK else piece)] = i
        # every way to put a piece together from two others, and its rank: the higher its score, the earlier
        rank = {i: r for r, i in enumerate(sorted(plain, key=lambda i: (-sp.get_score(i), i)))}
        found = sorted(
            (ids[piece[:k]] << 20 | ids[piece[k:]], rank[i], i)
            for piece, i in ids.items()
            for k in range(1, len(piece))
            if piece[:k] in ids and piece[k:] in ids
        )
        self.pairs, self.ranks, self.merged = (np.array(column, dtype=np.int64) for column in zip(*found, strict=True))
        self.by_rank = np.array(sorted(rank, key=rank.__getitem__), dtype=np.int64)
        self.place_bits = 31 - n.bit_length()  # a rank and a place in a word share 31 bits
        # a hash table of the pairs: each in its slot or, if that is taken, in the next free one
        bits = len(self.pairs).bit_length() + 2
        self._shift = np.uint64(64 - bits)
        self._slots = np.full((1 << bits) + len(self.pairs) + 1, -1)
        self._places = np.zeros(len(self._slots), dtype=np.int64)
        left, slot = np.arange(len(self.pairs)), self._slot(self.pairs)
        while len(left):
            free = np.flatnonzero(self._slots[slot] < 0)
            self._places[slot[free]] = left[free]  # of several for one slot, the last stays
            put = free[self._places[slot[free]] == left[free]]
            self._slots[slot[put]] = self.pairs[left[put]]
            rest = np.delete(np.arange(len(left)), put)
            left, slot = left[rest], slot[rest] + 1

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift).astype(np.int64)

    def _known(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the pairs form a piece, and the place of each of these in the table of pairs."""
        slot = self._slot(pairs)
        there = self._slots[slot]
        taken = np.flatnonzero((there != pairs) & (there >= 0))
        while len(taken):
            slot[taken] += 1
            there[taken] = self._slots[slot[taken]]
            taken = taken[(there[taken] != pairs[taken]) & (there[taken] >= 0)]
        hits = np.flatnonzero((there == pairs) & (pairs >= 0))
        return hits, self._places[slot[hits]]

    def segment(self, words: list[str], keys: int | np.ndarray, dropout: float, merges: list[tuple[np.ndarray, np.ndarray]] | None = None) -> list[bytes]:
        """The pieces of each word as little-endian 32-bit ids.

        ``keys``: what dropout draws by, for each word or for all. ``merges``
        receives the merges made in words of up to ``LONG_WORD`` characters: word
        and place.
        """
        lengths = np.array([len(w) for w in words])
        symbol, sizes = self.merge(self.symbols("".join(words)), lengths, np.broadcast_to(np.asarray(keys, dtype=np.uint64), len(words)), dropout, merges)
        flat, ends = symbol.astype("<i4").tobytes(), np.cumsum(sizes) * 4
        return [flat[b - n : b] for b, n in zip(ends.tolist(), (sizes * 4).tolist(), strict=True)]

    def symbols(self, text: str) -> np.ndarray:
        """The symbol of each character."""
        return self.chars[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")]

    def merge(
        self, symbol: np.ndarray, lengths: np.ndarray, key: np.ndarray, dropout: float, merges: list[tuple[np.ndarray, np.ndarray]] | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """``segment`` for words given as symbols, one after the other: all their pieces, and how many each word has."""
        word = np.repeat(np.arange(len(lengths)), lengths)
        starts = np.cumsum(lengths) - lengths
        at = np.arange(len(word)) - starts[word]
        skipped = np.uint64(int(dropout * (1 << 53)))
        left = np.full(len(word), _GONE, dtype=np.int64)
        for w in np.flatnonzero(lengths > LONG_WORD).tolist():
            found = self._merge_by_heap(symbol[starts[w] : starts[w] + lengths[w]].tolist(), int(key[w]), int(skipped))
            places, symbols = np.array(found, dtype=np.int64).T
            left[starts[w] + places] = symbols
        short = np.flatnonzero(lengths[word] <= LONG_WORD)
        if len(short):
            left[short] = self._merge_together(word[short], at[short], symbol[short], lengths, key, skipped, merges)
        kept = np.flatnonzero(left != _GONE)
        word, symbol = word[kept], left[kept]
        unknown = np.flatnonzero(symbol < 0)
        if len(unknown):
            raw = [chr(-1 - s).encode("utf-8", "surrogatepass") for s in symbol[unknown].tolist()]
            size = np.ones(len(symbol), dtype=np.int64)
            size[unknown] = [len(r) for r in raw]
            word, symbol = np.repeat(word, size), np.repeat(symbol, size)
            symbol[symbol < 0] = [self.bytes[b] for r in raw for b in r]
        return symbol, np.bincount(word, minlength=len(lengths))

    def _merge_together(
        self, word: np.ndarray, at: np.ndarray, symbol: np.ndarray, lengths: np.ndarray, key: np.ndarray, skipped: np.uint64, merges: list | None
    ) -> np.ndarray:
        """The symbol that each character's place holds after all merges, or ``_GONE``; one merge in each word at a time.

        The first characters of all words lie side by side, then all second ones, and
        so on, longest words first; so the best merges of all words are the minimum of
        a few rows. A merge only looks up the two pairs that it makes anew.
        """
        rows = np.flatnonzero(np.bincount(word, minlength=len(lengths)))
        rows = rows[np.argsort(-lengths[rows], kind="stable")]
        column = np.zeros(len(lengths), dtype=np.int64)
        column[rows] = np.arange(len(rows))
        longest = int(lengths[rows[0]])
        # each word has an empty place before its first character and one behind its last
        wide = np.r_[len(rows), np.searchsorted(-lengths[rows], -np.arange(longest + 1), side="right")]
        base = np.cumsum(wide) - wide
        cell = base[at + 1] + column[word]
        symbols = np.full(int(wide.sum()), _GONE, dtype=np.int64)
        symbols[cell] = symbol
        place = np.repeat(np.arange(len(wide)), wide)
        after, before = place + 1, place - 1
        best_of = np.full(len(symbols), _NEVER, dtype=np.int32)
        entries = np.zeros(len(symbols) if merges is not None else 0, dtype=np.int64)
        keys = key[rows]

        def consider(a: np.ndarray, b: np.ndarray, of: np.ndarray) -> None:
            """Note the rank of each pair at places a and b of words ``of``, unless it forms no piece or dropout skips it."""
            cells = base[a] + of
            hits, entry = self._known(symbols[cells] << 20 | symbols[base[b] + of])
            if skipped:
                drawn = ((a[hits] - 1) << 40 | (b[hits] - 1) << 20 | entry).astype(np.uint64)
                stay = np.flatnonzero(mix(keys[of[hits]] ^ mix(drawn)) >> np.uint64(11) >= skipped)
                hits, entry = hits[stay], entry[stay]
            best_of[cells] = _NEVER
            best_of[cells[hits]] = self.ranks[entry] << self.place_bits | a[hits]
            if merges is not None:
                entries[cells[hits]] = entry

        inner = np.flatnonzero(at + 1 < lengths[word])
        consider(at[inner] + 1, at[inner] + 2, column[word[inner]])
        while True:
            best = best_of[base[1] : base[1] + wide[1]].copy()
            for k in range(2, longest):
                np.minimum(best[: wide[k]], best_of[base[k] : base[k] + wide[k]], out=best[: wide[k]])
            of = np.flatnonzero(best != _NEVER)
            if not len(of):
                return symbols[cell]
            chosen = best[of].astype(np.int64)
            a = chosen & ((1 << self.place_bits) - 1)
            here = base[a] + of
            b = after[here]
            gone = base[b] + of
            c = after[gone]
            if merges is not None:
                merges.append((rows[of], (a - 1) << 40 | (b - 1) << 20 | entries[here]))
            symbols[here], symbols[gone] = self.by_rank[chosen >> self.place_bits], _GONE
            best_of[gone] = _NEVER
            after[here] = c
            before[base[c] + of] = a
            consider(np.r_[before[here], a], np.r_[a, c], np.r_[of, of])

    @cached_property
    def _entries(self) -> dict[int, tuple[int, int, int]]:
        """For each pair its place in the table, its rank and the merged piece."""
        return dict(zip(self.pairs.tolist(), zip(range(len(self.pairs)), self.ranks.tolist(), self.merged.tolist(), strict=True), strict=True))

    def _merge_by_heap(self, symbols: list[int], key: int, skipped: int) -> list[tuple[int, int]]:
        """The same merges as in ``segment`` for one word: place and symbol of each piece."""
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        candidates: list[tuple[int, int, int, int]] = []

        def consider(a: int, b: int) -> None:
            if a < 0 or b >= end or symbols[a] < 0 or symbols[b] < 0:
                return
            pair = symbols[a] << 20 | symbols[b]
            if pair in self._entries:
                entry, rank, merged = self._entries[pair]
                place = (a << 40 | b << 20 | entry) & 0xFFFFFFFFFFFFFFFF
                if not skipped or mix_one(key ^ mix_one(place)) >> 11 >= skipped:
                    heapq.heappush(candidates, (rank, a, pair, merged))

        for a in range(end - 1):
            consider(a, a + 1)
        gone = [False] * end
        while candidates:
            _, a, pair, merged = heapq.heappop(candidates)
            b = after[a]
            if gone[a] or b >= end or symbols[a] << 20 | symbols[b] != pair:
                continue  # one of the two has been merged since
            symbols[a], gone[b], after[a] = merged, True, after[b]
            if after[a] < end:
                before[after[a]] = a
            consider(before[a], a)
            consider(a, after[a])
        return [(a, symbols[a]) for a in range(end) if not gone[a]]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a document's pieces."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


def split_words(text: str) -> list[str]:
    """The words of a text, each without the one space before it; the model puts one before the first."""
    if not text:
        return []
    return [run[1:] for run in _RUNS.findall(" " + text)] if "  " in text or text[0] == " " else text.split(" ")


class Lists:
    """Lists of numbers, kept one after the other in one array."""

    def __init__(self, dtype: type):
        self.values, self.starts, self.sizes = np.zeros(0, dtype), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.values = np.concatenate([self.values, values.astype(self.values.dtype)])

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the lists ``which``, one list after the other, and the size of each."""
        sizes = self.sizes[which]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[which] - ends + sizes, sizes)
        shift += np.arange(len(shift))
        return self.values[shift], sizes


class PieceEncoder:
    """Encodes texts, remembering how the words it has seen merge without dropout."""

    def __init__(self, model: PieceModel, seed: int = 0, dropout: float = DROPOUT):
        self.model, self.seed, self.dropout = model, zlib.crc32(str(seed).encode()), dropout
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = defaultdict(count().__next__)  # the number of each word, given when it is first met
        # for each word its characters, its pieces, and hashes of the places merged
        self.spelled, self.pieces, self.places = Lists(np.int32), Lists(np.int32), Lists(np.uint64)

    def _learn(self, words: list[str]) -> None:
        merges: list[tuple[np.ndarray, np.ndarray]] = []
        symbols, lengths = self.model.symbols(" " + " ".join(words)), np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.spelled.add(symbols, lengths)
        self.pieces.add(*self.model.merge(symbols, lengths, np.zeros(len(words), np.uint64), 0.0, merges))
        word, place = (np.concatenate([np.zeros(0, np.int64), *(m[i] for m in merges)]) for i in (0, 1))
        self.places.add(mix(place[np.argsort(word, kind="stable")]), np.bincount(word, minlength=len(words)))

    def __call__(self, texts: list[str], draws: list[int]) -> list[np.ndarray]:
        """The pieces of each text; ``draws`` holds a number of up to 64 bits for each, by which its dropout is drawn."""
        split = [split_words(text) for text in texts]
        if len(self.known) > REMEMBER:
            self._forget()
        before = len(self.known)
        cuts = np.cumsum([0, *map(len, split)])
        source = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, int(cuts[-1]))
        if len(self.known) > before:
            self._learn(list(islice(self.known, before, None)))
        found = self.pieces
        if self.dropout > 0:
            position = np.arange(len(source)) - np.repeat(cuts[:-1], np.diff(cuts))
            documents = mix(mix(np.array(draws, dtype=np.uint64)) + np.uint64(self.seed))
            keys = mix(np.repeat(documents, np.diff(cuts)) + position.astype(np.uint64))
            again = self._skipping(source, None, keys)
            if len(again):
                made = self.model.merge(*self.spelled.take(source[again]), keys[again], self.dropout)
                found = copy(self.pieces)
                source[again] = len(found.sizes) + np.arange(len(again))
                found.add(*made)
        pieces, sizes = found.take(source)
        ends = np.r_[0, np.cumsum(sizes)][cuts].tolist()
        return [pieces[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def _skipping(self, which: np.ndarray, distinct: list[str] | None, keys: np.ndarray) -> np.ndarray:
        """The occurrences whose draw skips a merge of their word; of long words all, as their merges are not kept.

        ``which``: the place of each occurrence's word in ``distinct``, or without that list the word's number.
        """
        numbers = which if distinct is None else np.array([self.known[w] for w in distinct])[which]
        places, sizes = self.places.take(numbers)
        skipped = mix(np.repeat(keys, sizes) ^ places) >> np.uint64(11) < np.uint64(int(self.dropout * (1 << 53)))
        again = self.spelled.sizes[numbers] > LONG_WORD
        again[np.repeat(np.arange(len(numbers)), sizes)[skipped]] = True
        return np.flatnonzero(again)


def encode_documents(
    docs: DataFrame, model: bytes, seed: int = 0, dropout: float = DROPOUT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with ``token_ids`` added (in place of a column of that name)."""
    docs = docs.drop("token_ids")
    id_at, text_at = docs.columns.index(id_col), docs.columns.index(text_col)
    # A broadcast value lives as long as its worker process: the next task there finds the words already segmented.
    worker = docs.sparkSession.sparkContext.broadcast({})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker.value:
            worker.value["encoder"] = PieceEncoder(PieceModel(model), seed, dropout)
        encoder = worker.value["encoder"]
        for batch in batches:
            texts = [t or "" for t in batch.column(text_at).to_pylist()]
            draws = [0 if i is None else int.from_bytes(blake2b(str(i).encode(), digest_size=8).digest()) for i in batch.column(id_at).to_pylist()]
            at = 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and size < GROUP_CHARS:
                    size += len(texts[end])
                    end += 1
                found = encoder(texts[at:end], draws[at:end])
                offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                ids = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([*batch.slice(at, end - at).columns, ids], [*batch.schema.names, "token_ids"])
                at = end

    return docs.mapInArrow(encode, StructType([*docs.schema.fields]).add("token_ids", ArrayType(IntegerType())))


def decode_documents(encoded: DataFrame, model: bytes, id_col: str = "doc_id") -> DataFrame:
    """The id and decoded text of documents that carry ``token_ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(model)
        for batch in batches:
            lists = batch.column(1)
            texts = [pieces.decode(lists[i].values.to_numpy()) if lists[i].is_valid else None for i in range(len(batch))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [id_col, "text"])

    kept = encoded.select(id_col, "token_ids")
    return kept.mapInArrow(decode, StructType([kept.schema[id_col]]).add("text", "string"))
