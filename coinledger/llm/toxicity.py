"""Toxicity by the nearest labelled examples: TF-IDF cosine, weighted votes, evidence.

1. A bounded sample of labelled documents gives the examples, and tells which
   words are bound to toxic texts: at least ``LIFT`` times as frequent there,
   beyond chance. These words weigh ``EXTRA`` times as much as others.
2. All documents are counted for the document frequencies of all words.
3. The examples' TF-IDF vectors over all their words form a block-max index: the
   ``COMMON`` most frequent words have a table in blocks of ``BLOCK`` like
   examples, with each word's largest weight in each block; other words have inverted
   lists. Rare words are added up first, and the examples they favour set the score
   to beat. A block whose largest weights cannot reach it is skipped, so the
   neighbours found are exactly the nearest.
4. Words of a text that no example holds cannot bring it nearer to one, but count
   in its length. Their document frequencies are too many to send to all tasks;
   they are joined to the few such words of each text.
5. Neighbours vote by distance. Votes become probabilities by a logistic fit on
   the examples, each scored without itself.

Defined cases: a null or empty text has no words, and like one that shares none
with any example it gets the calibrated rate of toxic examples; ties at the last
place all vote; without examples of both labels every score is the rate of toxic
ones (0 without labels). Words that no example holds are counted over the texts
that are scored. Other columns are kept or ignored as stated below.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinledger.llm.labelled import labelled_sample
from coinledger.llm.words import hashed_words
from coinledger.session import materialize

EXAMPLES = 20_000
LEAST_DOCUMENTS = 4
LIFT = 3.0
SURE = 3.5
NEIGHBOURS = 15
PRIOR_WEIGHT = 0.3
EXTRA = 4.0
COMMON = 512
BLOCK = 32
LEADERS = 64
GROUP = 128
TIE = 1e-6
CALIBRATION = 3_000


class Counts(NamedTuple):
    """The distinct words of consecutive texts: those of text ``i`` lie in ``starts[i]:starts[i + 1]``."""

    words: np.ndarray
    counts: np.ndarray
    starts: np.ndarray

    def each(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for a, b in zip(self.starts[:-1].tolist(), self.starts[1:].tolist(), strict=True):
            yield self.words[a:b], self.counts[a:b]


def _counted(text: np.ndarray, words: np.ndarray, texts: int) -> Counts:
    """Count equal words within each text; ``text`` ascends."""
    order = np.lexsort((words, text))
    text, words = text[order], words[order]
    first = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (text[1:] != text[:-1])][: len(words)])
    return Counts(words[first], np.diff(np.r_[first, len(words)]), np.searchsorted(text[first], np.arange(texts + 1)))


class Terms:
    """The words of the examples, numbered in the order of their hashes."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes

    def counts(self, column: pa.Array) -> Iterator[tuple[Counts, Counts]]:
        """For runs of texts the numbers of their known words, and the hashes of the others."""
        for words in hashed_words(column):
            texts = len(words.starts) - 1
            text = np.repeat(np.arange(texts), np.diff(words.starts))
            term = np.minimum(np.searchsorted(self.hashes, words.hashes), max(len(self.hashes) - 1, 0))
            known = self.hashes[term] == words.hashes if len(self.hashes) else np.zeros(len(term), dtype=bool)
            # text and number in one integer sort faster than two columns
            both, n = np.unique(text[known] << 32 | term[known], return_counts=True)
            starts = np.searchsorted(both, np.arange(texts + 1) << 32)
            yield Counts(both & 0xFFFFFFFF, n, starts), _counted(text[~known], words.hashes[~known], texts)


def telling_words(sample: DataFrame) -> list[int]:
    """Hashes of the words bound to label 1 in the sample."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, place = batch.column(1).to_numpy(), 0
            for words in hashed_words(batch.column(0)):
                n = len(words.starts) - 1
                text = np.repeat(np.arange(n), np.diff(words.starts))
                once = np.unique(np.rec.fromarrays([words.hashes, text])) if len(text) else None
                if once is not None:
                    term, of = np.unique(once.f0, return_inverse=True)
                    toxic = np.bincount(of, weights=labels[place : place + n][once.f1]).astype(np.int64)
                    columns = [pa.array(term.view(np.int64)), pa.array(toxic), pa.array(np.bincount(of) - toxic)]
                    yield pa.RecordBatch.from_arrays(columns, ["term", "toxic", "clean"])
                place += n

    totals = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    n_toxic, n_clean = int(totals[0]), int(totals[1] - totals[0])
    if not n_toxic or not n_clean:
        return []
    counts = sample.select("text", F.col("label").cast("int")).mapInArrow(count, "term bigint, toxic bigint, clean bigint")
    rate_toxic, rate_clean = F.col("toxic") / n_toxic, (F.col("clean") + 0.5) / n_clean
    overall = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    surprise = (F.col("toxic") - overall * n_toxic) / F.sqrt(overall * n_toxic)
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    bound = counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (rate_toxic >= LIFT * rate_clean) & (surprise >= SURE))
    return [row.term for row in bound.select("term").collect()]


def document_frequencies(docs: DataFrame, terms: Terms) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, and how many documents there are: counted over all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(len(terms.hashes), dtype=np.int64), 0
        for batch in batches:
            rows += len(batch)
            for known, _ in terms.counts(batch.column(0)):
                found += np.bincount(known.words, minlength=len(found))
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, some]), pa.array(np.r_[rows, found[some]])], ["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    term, n = counted["term"].to_numpy(), counted["n"].to_numpy()
    frequencies = np.zeros(len(terms.hashes), dtype=np.int64)
    frequencies[term[term >= 0]] = n[term >= 0]
    return frequencies, int(n[term < 0].sum())


class ExampleIndex:
    """Example vectors by word, in blocks. Equal vectors are one entry with several votes."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], ids: list[int], labels: list[int], n_terms: int):
        groups: dict[bytes, int] = {}
        found = np.array([groups.setdefault(sha256(t.tobytes() + w.tobytes()).digest(), len(groups)) for t, w in vectors], dtype=np.int64)
        first = np.unique(found, return_index=True)[1]
        entry = np.repeat(np.arange(len(first), dtype=np.int32), [len(vectors[i][0]) for i in first])
        term = np.concatenate([vectors[i][0] for i in first]) if len(first) else np.zeros(0, np.int64)
        weight = np.concatenate([vectors[i][1] for i in first]).astype(np.float32, copy=False) if len(first) else np.zeros(0, np.float32)
        common = np.argsort(-np.bincount(term, minlength=n_terms), kind="stable")[:COMMON]
        self.column = np.full(n_terms, -1, dtype=np.int32)
        self.column[common] = np.arange(len(common))
        dense = self.column[term] >= 0
        table = np.zeros((-(-len(first) // BLOCK) * BLOCK, len(common)), dtype=np.float32)
        table[entry[dense], self.column[term[dense]]] = weight[dense]
        # like texts side by side keep the blocks' bounds tight: by the nearest of some leaders, then by length
        lengths = np.bincount(entry, minlength=len(first))
        leaders = table[np.argsort(lengths, kind="stable")[:: max(len(first) // LEADERS, 1)]]
        order = np.lexsort((lengths, (table[: len(first)] @ leaders.T).argmax(axis=1))) if len(first) else np.zeros(0, np.int64)
        place = np.argsort(order).astype(np.int32)
        for column in table.T:  # one at a time, as the table is large
            column[: len(first)] = column[order]
        self.table, self.largest = table, table.reshape(-1, BLOCK, len(common)).max(axis=1)
        self.entry_of = place[found]
        self.ids = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(self.ids, self.entry_of, np.array(ids, dtype=np.int64))
        self.votes = np.zeros((len(first), 2))
        np.add.at(self.votes, self.entry_of, np.c_[np.ones(len(ids)), np.array(labels, dtype=np.float64)])
        entry, term, weight = place[entry[~dense]], term[~dense], weight[~dense]
        order = np.argsort(term, kind="stable")
        self.entry, self.weight = entry[order], weight[order]
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.skipped = self.compared = 0  # blocks, over all searches

    def _rare(self, term: np.ndarray, weight: np.ndarray) -> np.ndarray | float:
        """The part of each entry's product that comes from the inverted lists."""
        starts, ends = self.starts[term], self.starts[term + 1]
        listed = np.flatnonzero(ends > starts)
        if not len(listed):
            return 0.0
        spans = [slice(a, b) for a, b in zip(starts[listed].tolist(), ends[listed].tolist(), strict=True)]
        added = np.concatenate([self.weight[s] for s in spans]) * np.repeat(weight[listed].astype(np.float32), (ends - starts)[listed])
        return np.bincount(np.concatenate([self.entry[s] for s in spans]), added, len(self.table))

    def products(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[np.ndarray]:
        """For each vector its product with every entry that can be among the ``k`` nearest, and 0 for the others."""
        for at in range(0, len(vectors), GROUP):
            group = vectors[at : at + GROUP]
            common = np.zeros((len(group), self.table.shape[1]), dtype=np.float32)
            scores = np.zeros((len(group), len(self.table)), dtype=np.float32)
            beat = np.zeros(len(group), dtype=np.float32)
            for i, (term, weight) in enumerate(group):
                column = self.column[term]
                common[i, column[column >= 0]] = weight[column >= 0]
                scores[i] = self._rare(term, weight)
            blocks = scores.reshape(len(group), -1, BLOCK)
            most = blocks.max(axis=2)
            if k < most.shape[1]:
                for i, b in enumerate(np.argpartition(most, -k, axis=1)[:, -k:]):  # the best entries of k blocks
                    best = b * BLOCK + blocks[i, b].argmax(axis=1)
                    beat[i] = (scores[i, best] + self.table[best] @ common[i]).min()
            reach = most + common @ self.largest.T
            if k <= BLOCK and len(self.table):
                for i, b in enumerate(reach.argmax(axis=1).tolist()):  # the most promising block may set a higher one
                    beat[i] = max(beat[i], np.partition(blocks[i, b] + self.table[b * BLOCK : (b + 1) * BLOCK] @ common[i], -k)[-k])
            able = reach >= beat[:, None] - 2 * TIE
            self.compared += int(able.sum())
            self.skipped += int((~able).sum())
            for b in range(able.shape[1]):
                rows = np.flatnonzero(able[:, b])
                if len(rows):
                    blocks[rows, b] += common[rows] @ self.table[b * BLOCK : (b + 1) * BLOCK].T
            blocks[~able] = 0
            yield from scores[:, : len(self.ids)]

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> list[tuple[float, int, float, float]]:
        """(cosine, entry, votes, toxic votes) of the nearest entries, nearest first, until ``k`` votes are in."""
        return next(self.nearest_to_each([(term, weight)], k))

    def nearest_to_each(
        self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int, without: list[tuple[int, int]] | None = None
    ) -> Iterator[list[tuple[float, int, float, float]]]:
        """``nearest`` for many vectors. ``without``: for each an entry and a label; one vote of that label is left out there."""
        for i, scores in enumerate(self.products(vectors, k + 1)):
            # one entry more than votes are asked for, as one may be left without any
            least = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else 0.0
            at = np.flatnonzero((scores >= least - TIE) & (scores > 0))
            votes = self.votes[at]
            if without:
                votes[at == without[i][0]] -= (1, without[i][1])
                at, votes = at[votes[:, 0] > 0], votes[votes[:, 0] > 0]
            order = np.lexsort((at, -scores[at]))
            at, votes = at[order], votes[order]
            last = np.searchsorted(np.cumsum(votes[:, 0]), k)
            if last < len(at):
                near = scores[at] >= scores[at[last]] - TIE
                at, votes = at[near], votes[near]
            yield list(zip(scores[at].tolist(), at.tolist(), *votes.T.tolist(), strict=True))


def vote(neighbours: list[tuple[float, int, float, float]], prior: float) -> float:
    """The share of toxic votes, near ones counting more; far neighbours alone hardly move it from ``prior``."""
    cosine, _, votes, toxic = np.array(neighbours, dtype=np.float64).reshape(-1, 4).T
    weight = cosine**2 / (1.05 - np.minimum(cosine, 1.0))
    return float((weight @ toxic + PRIOR_WEIGHT * prior) / (weight @ votes + PRIOR_WEIGHT))


def logistic_fit(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic curve."""
    design, found = np.c_[x, np.ones_like(x)], np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-design @ found))
        slope = design.T @ (p - y) + 0.1 * found
        bend = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        found -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(found[0]), float(found[1])


class Judgement(NamedTuple):
    """Turns votes into probabilities: the rate of toxic examples, and slope and offset of the curve."""

    base: float
    curve: tuple[float, float] | None

    def __call__(self, near: list[tuple[float, int, float, float]]) -> float:
        """The probability that a text with these neighbours is toxic."""
        if not self.curve:
            return self.base
        return float(1 / (1 + np.exp(-(self.curve[0] * vote(near, self.base) + self.curve[1]))))


class ToxicityModel:
    """Scores texts by their nearest examples, given as (id, label, terms, counts)."""

    def __init__(self, terms: Terms, telling: np.ndarray, frequencies: np.ndarray, documents: int, examples: list[tuple[int, int, np.ndarray, np.ndarray]]):
        self.terms, self.documents = terms, documents
        self.rarity = (np.log((1 + documents) / (1 + frequencies)) + 1) * np.where(telling, EXTRA, 1.0)
        ids, labels = [e[0] for e in examples], [e[1] for e in examples]
        base, curve, self.index = float(np.mean(labels)) if examples else 0.0, None, None
        if 0 < base < 1:
            vectors = []
            for _, _, term, count in examples:
                weight = self.weights(term, count)
                vectors.append((term, (weight / max(np.sqrt(weight @ weight), 1e-300)).astype(np.float32)))
            self.index = ExampleIndex(vectors, ids, labels, len(terms.hashes))
            # examples come ordered by a hash of their ids: the first are a sample of all
            first = vectors[:CALIBRATION]
            own = list(zip(self.index.entry_of.tolist(), labels, strict=True))
            votes = [vote(near, base) for near in self.index.nearest_to_each(first, NEIGHBOURS, own)]
            curve = logistic_fit(np.array(votes), np.array(labels[: len(first)], dtype=np.float64))
        self.judgement = Judgement(base, curve)

    def parts(self) -> tuple[np.ndarray, np.ndarray, dict | None]:
        """What a search needs, as plain arrays: tasks can read these without an installed copy of this library."""
        return self.terms.hashes, self.rarity, self.index and vars(self.index)

    @classmethod
    def from_parts(cls, hashes: np.ndarray, rarity: np.ndarray, index: dict | None) -> ToxicityModel:
        """A model that searches, from its ``parts``."""
        model = cls.__new__(cls)
        model.terms, model.rarity, model.index = Terms(hashes), rarity, None
        if index is not None:
            model.index = ExampleIndex.__new__(ExampleIndex)
            vars(model.index).update(index, entry=index["entry"].astype(np.intp))  # sent in half the size, summed faster
        return model

    def weights(self, term: np.ndarray, count: np.ndarray) -> np.ndarray:
        return (1 + np.log(count)) * self.rarity[term]

    def search(self, column: pa.Array) -> Iterator[tuple[float, list[tuple[float, int, float, float]], np.ndarray, np.ndarray]]:
        """For each text the squared length of its known part, the nearest examples by their products with it, and its other words with their counts."""
        if self.index is None:
            nothing = np.zeros(0, dtype=np.int64)
            yield from ((0.0, [], nothing, nothing) for _ in range(len(column)))
            return
        for known, others in self.terms.counts(column):
            vectors = [(term, self.weights(term, count)) for term, count in known.each()]
            lengths = [np.sqrt(weight @ weight) for _, weight in vectors]
            units = [(term, weight / (length or 1.0)) for (term, weight), length in zip(vectors, lengths, strict=True)]
            found = self.index.nearest_to_each(units, NEIGHBOURS)
            for length, near, (other, count) in zip(lengths, found, others.each(), strict=True):
                yield float(length**2), [(p * length, int(self.index.ids[e]), n, t) for p, e, n, t in near], other.view(np.int64), count


def _hashed_id(example: tuple[int, int, np.ndarray, np.ndarray]) -> tuple[int, int]:
    return zlib.crc32(str(example[0]).encode()), example[1]


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", examples: int = EXAMPLES) -> ToxicityModel:
    """Fit on up to ``examples`` of the labelled documents; document frequencies come from all of ``docs``."""
    sample = labelled_sample(docs, labels, label, examples)
    telling = np.array(telling_words(sample), dtype=np.int64).view(np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = Terms(np.zeros(0, dtype=np.uint64))
        for batch in batches:
            found = [text for _, others in nothing.counts(batch.column(2)) for text in others.each()]
            lists = pa.array([w.view(np.int64) for w, _ in found], pa.list_(pa.int64())), pa.array([n.astype(np.int32) for _, n in found], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *lists], ["doc_id", "label", "words", "counts"])

    rows = sample.select(F.col("doc_id").cast("long"), F.col("label").cast("int"), "text")
    rows = rows.mapInArrow(count, "doc_id bigint, label int, words array<bigint>, counts array<int>").toArrow().combine_chunks()
    cuts = np.cumsum(pc.list_value_length(rows["words"]).to_numpy())[:-1]
    words, counts = (pc.list_flatten(rows[name]).to_numpy() for name in ("words", "counts"))
    ids, marks = rows["doc_id"].to_pylist(), rows["label"].to_pylist()
    terms = Terms(np.unique(words.view(np.uint64)))
    numbers = np.searchsorted(terms.hashes, words.view(np.uint64)).astype(np.int32)
    del rows, words  # large, and not needed while the documents are counted
    found = sorted(zip(ids, marks, np.split(numbers, cuts), np.split(counts, cuts), strict=True), key=_hashed_id) if ids else []
    return ToxicityModel(terms, np.isin(terms.hashes, telling), *document_frequencies(docs, terms), found)


def _scored(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """The first column of ``texts``, score and evidence; the second column holds the texts."""
    key = texts.schema[0]
    near_type = pa.list_(pa.struct([("product", pa.float64()), ("doc_id", pa.int64()), ("votes", pa.float64()), ("toxic", pa.float64())]))

    sent = texts.sparkSession.sparkContext.broadcast(model.parts())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ToxicityModel.from_parts(*sent.value)
        for batch in batches:
            squares, near, others, counts = zip(*finder.search(batch.column(1)), strict=True) if len(batch) else ((), (), (), ())
            near = [[dict(zip(("product", "doc_id", "votes", "toxic"), n, strict=True)) for n in found] for found in near]
            columns = [pa.array(squares, pa.float64()), pa.array(near, near_type), *(pa.array(c, pa.list_(pa.int64())) for c in (others, counts))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [key.name, "square", "near", "words", "counts"])

    named = f"{key.name} {key.dataType.simpleString()}"
    near_sql = "array<struct<product: double, doc_id: bigint, votes: double, toxic: double>>"
    schema = f"{named}, square double, near {near_sql}, words array<bigint>, counts array<bigint>"
    found = materialize(texts.mapInArrow(search, schema).withColumn("_row", F.monotonically_increasing_id()))
    others = found.select("_row", F.inline(F.arrays_zip("words", "counts")).alias("word", "count"))
    frequencies = others.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log((1 + F.greatest(F.lit(model.documents), "n")) / (1 + F.col("n"))) + 1
    squares = others.join(frequencies, "word").groupBy("_row").agg(F.sum(F.pow((1 + F.log("count")) * rarity, F.lit(2))).alias("others"))
    whole = found.join(squares, "_row", "left").select(key.name, F.sqrt(F.col("square") + F.coalesce("others", F.lit(0.0))).alias("length"), "near")

    judgement = model.judgement  # without the index, which need not be sent again

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64())]))
        for batch in batches:
            near = [[(n["product"] / length, n["doc_id"], n["votes"], n["toxic"]) for n in found]
                    for length, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            evidence = [[{"doc_id": n[1], "cosine": n[0]} for n in found[:3]] for found in near]
            scores = pa.array([judgement(found) for found in near], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores, pa.array(evidence, kind)], [key.name, "score", "evidence"])

    return whole.mapInArrow(score, f"{named}, score double, evidence array<struct<doc_id: bigint, cosine: double>>")


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and evidence: the nearest labelled examples with their cosines."""
    return _scored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model)


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score below ``limit``."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)  # a score follows from the text alone, and ids may be missing
    toxic = _scored(docs.select(digest.alias("_digest"), "text"), model).where(F.col("score") >= limit).select("_digest").distinct()
    return docs.withColumn("_digest", digest).join(toxic, "_digest", "left_anti").select(docs.columns)
