"""Text quality: random-indexing word vectors pooled per document, then a two-layer network.

1. Every token has a fixed sparse random vector. A token's word vector is the sum
   of its neighbours' random vectors over the whole corpus, so tokens used alike
   get alike vectors. Tokens are hashed into ``BUCKETS`` rows: a task sends one
   partial sum, of a size that doesn't depend on the texts.
2. A document is the mean of its tokens' unit vectors.
3. A network with one hidden layer is fitted on a bounded sample of labelled
   documents. A temperature, fitted on a part that it didn't learn from, makes its
   outputs probabilities.

Tokens are runs of letters and digits or of symbols, in their case. Words in
capitals share one row, and so do tokens that repeat the one before.

Defined cases: a null or empty text has a zero vector and the score the network
gives to that; without labels of both kinds every score is the share of label 1
(0.5 without labels). Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinledger.llm.labelled import labelled_sample
from coinledger.llm.words import _WORD, byte_slices, mix, run_hashes, text_array

EXAMPLES = 20_000
BUCKETS = 1 << 13
DIMS = 32
NONZEROS = 2
REPEAT, CAPITALS = 0, 1
HIDDEN = 24

_KIND = np.where(_WORD, 1, 2).astype(np.int8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0


def tokens(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows of the tokens of consecutive texts, how many lie before each text)."""
    for _, data, offsets in byte_slices(text_array(column)):
        kind = _KIND[data]
        change = np.ones(len(data), dtype=bool)
        change[1:] = kind[1:] != kind[:-1]
        change[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(change)
        ends = np.r_[starts[1:], len(data)]
        real = kind[starts] > 0
        starts, ends = starts[real], ends[real]
        hashes = run_hashes(data, starts, ends)
        before = np.searchsorted(starts, offsets)
        row = 2 + (hashes % np.uint64(BUCKETS - 2)).astype(np.int64)
        if len(row):
            high = (data >= ord("A")) & (data <= ord("Z"))
            row[high[starts] & high[ends - 1] & (ends - starts > 1)] = CAPITALS
            again = np.r_[False, hashes[1:] == hashes[:-1]]
            again[before[:-1][before[:-1] < len(row)]] = False
            row[again] = REPEAT
        yield row, before


def random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero components of each row's random vector."""
    drawn = mix(np.arange(1, BUCKETS * NONZEROS + 1, dtype=np.uint64)).reshape(BUCKETS, NONZEROS)
    return (drawn % np.uint64(DIMS)).astype(np.int64), np.where(drawn >> np.uint64(63), 1.0, -1.0)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit word vectors, one for each row of the token table, from all of ``docs``."""
    names = [f"v{i}" for i in range(DIMS)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = random_vectors()
        total = np.zeros(BUCKETS * DIMS)
        for batch in batches:
            for row, before in tokens(batch.column(0)):
                joined = np.ones(max(len(row) - 1, 0), dtype=bool)
                cuts = before[1:-1]
                joined[cuts[(cuts > 0) & (cuts < len(row))] - 1] = False
                left, right = row[:-1][joined], row[1:][joined]
                for k in range(NONZEROS):
                    for word, beside in ((left, right), (right, left)):
                        total += np.bincount(word * DIMS + places[beside, k], signs[beside, k], BUCKETS * DIMS)
        total = total.reshape(BUCKETS, DIMS)
        some = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(c) for c in total[some].T)], ["row", *names])

    schema = ", ".join(["row bigint", *(f"{n} double" for n in names)])
    summed = docs.select("text").mapInArrow(sums, schema).groupBy("row").agg(*(F.sum(n).alias(n) for n in names))
    vectors = np.zeros((BUCKETS, DIMS))
    for row in summed.collect():
        vectors[row[0]] = row[1:]
    return vectors / np.maximum(np.sqrt((vectors**2).sum(axis=1, keepdims=True)), 1e-9)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text."""
    found = [np.zeros((0, DIMS))]
    for row, before in tokens(column):
        sums = np.zeros((len(before) - 1, DIMS))
        some = np.flatnonzero(np.diff(before))
        if len(some):
            sums[some] = np.add.reduceat(vectors[row], before[some], axis=0) / np.diff(before)[some, None]
        found.append(sums)
    return np.concatenate(found)


class Network:
    """A two-layer network with a calibrated output."""

    def __init__(self, x: np.ndarray, y: np.ndarray, epochs: int = 60, seed: int = 7):
        self.base = float(y.mean()) if len(y) else 0.5
        self.weights = None
        if not 0 < y.sum() < len(y):
            return
        random = np.random.default_rng(seed)
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        order = random.permutation(len(x))
        held, used = order[: len(x) // 5], order[len(x) // 5 :]
        x = (x - self.mean) / self.spread
        w = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        first, second, step = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w], 0
        for _ in range(epochs):
            random.shuffle(used)
            for at in range(0, len(used), 128):
                rows = used[at : at + 128]
                hidden = np.tanh(x[rows] @ w[0] + w[1])
                error = (1 / (1 + np.exp(-(hidden @ w[2] + w[3]))) - y[rows]) / len(rows)
                back = np.outer(error, w[2]) * (1 - hidden**2)
                slopes = [x[rows].T @ back + 1e-4 * w[0], back.sum(axis=0), hidden.T @ error + 1e-4 * w[2], error.sum(keepdims=True)]
                step += 1
                for a, m, v, g in zip(w, first, second, slopes, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    a -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self.weights, self.temperature = w, 1.0
        if len(held):
            out = self._output(x[held])
            choices = np.geomspace(0.25, 8, 60)
            loss = [np.logaddexp(0, np.where(y[held] > 0, -out, out) / t).mean() for t in choices]
            self.temperature = float(choices[int(np.argmin(loss))])

    def _output(self, x: np.ndarray) -> np.ndarray:
        w = self.weights
        return np.tanh(x @ w[0] + w[1]) @ w[2] + w[3]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of label 1."""
        if self.weights is None:
            return np.full(len(x), self.base)
        return 1 / (1 + np.exp(-self._output((x - self.mean) / self.spread) / self.temperature))


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", examples: int = EXAMPLES) -> DataFrame:
    """doc_id and score (the probability of label 1) of every document, learned from up to ``examples`` labelled ones."""
    vectors = word_vectors(docs)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pooled(batch.column(1), vectors).tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["label", "vector"])

    sample = labelled_sample(docs, labels, label, examples).select(F.col("label").cast("int"), "text")
    rows = sorted((r.vector, r.label) for r in sample.mapInArrow(pool, "label int, vector array<double>").collect())
    network = Network(np.array([r[0] for r in rows]).reshape(-1, DIMS), np.array([r[1] for r in rows], dtype=np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(network(pooled(batch.column(1), vectors)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")
