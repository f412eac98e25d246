"""A table of token ids: documents end to end in id order, their boundaries Elias-Fano coded.

``write_token_store`` encodes every text and writes Parquet rows of about a
million ids ("segments"). A segment holds the concatenated ids as one binary
array and the document boundaries in it as an Elias-Fano sequence, so a
document's ids are found by two selects and one slice. Parquet files are
written by Spark's committer: a task that is lost and run again leaves no half
written or doubled segment.

Defined cases: a null or empty text is a document of the end id alone; rows
with a null id come first; rows that share an id keep the order of their texts;
an empty table gives an empty store. Other columns are not read.
"""

from __future__ import annotations

import json
import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from coinledger.llm.elias_fano import EliasFano, encode

SEGMENT_IDS = 1 << 20
SEGMENTS = "part int, segment int, doc_ids array<bigint>, bounds binary, ids binary, id_bytes int, n_ids bigint"

# A space inside or at the end of a run of white space: there, cutting the text
# before the space would cut a pre-token of the byte-level pattern in two.
_INNER_SPACE = re.compile(r"\s (?:\s|$)")

# Byte-level vocabularies write a byte as a letter: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class TextEncoder:
    """Encodes whole texts with a tokenizer of the ``tokenizers`` library.

    Byte-level tokenizers never merge across the space before a word, so each
    distinct word is encoded once and remembered (at most ``remember`` words).
    Texts with unusual white space or with added tokens such as ``<|endoftext|>``,
    and those of other tokenizers, are encoded whole.
    """

    def __init__(self, tokenizer_json: str, remember: int = 500_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        spec = json.loads(tokenizer_json)
        before = spec.get("pre_tokenizer") or {}
        self._by_word = before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and not spec.get("normalizer")
        self._added = [token["content"] for token in spec.get("added_tokens") or ()]
        self._words = _Remembered(self._word, remember)
        self._marks = _Remembered(self._whole, remember)

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()

    def _word(self, word: str) -> bytes:
        """A word after a space. Punctuation behind its last letter is encoded apart, as the pattern does."""
        bare = word.rstrip(string.punctuation)
        if bare and bare != word and bare[-1].isalpha():
            return self._words[bare] + self._marks[word[len(bare) :]]
        if word.isalpha():  # one pre-token: the model alone gives its ids, without offsets and masks
            found = self._model.tokenize((" " + word).encode().decode("latin-1").translate(_BYTE_LETTERS))
            return np.array([piece.id for piece in found], dtype=self.dtype).tobytes()
        return self._whole(" " + word)

    def __call__(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian integers of ``dtype``."""
        if not self._by_word or _INNER_SPACE.search(text) or any(token in text for token in self._added):
            return self._whole(text)
        first, *rest = text.split(" ")
        return self._whole(first) + b"".join(map(self._words.__getitem__, rest))


class _Remembered(dict):
    def __init__(self, make, limit: int):
        super().__init__()
        self._make, self._limit = make, limit

    def __missing__(self, key):
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._make(key)
        return value


def write_token_store(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text of ``docs`` and write the store to the new folder ``path``, in ascending id order."""
    # A broadcast value lives as long as its worker process: the next task there finds the words already encoded.
    worker = docs.sparkSession.sparkContext.broadcast({})

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        if "encoder" not in worker.value:
            worker.value["encoder"] = TextEncoder(tokenizer_json)
        encoder, part = worker.value["encoder"], TaskContext.get().partitionId()
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        doc_ids: list[int | None] = []
        pieces: list[bytes] = []
        bounds, segment = [0], 0

        def segment_row() -> pa.RecordBatch:
            ids = b"".join(pieces)
            row = [part], [segment], [doc_ids], [encode(np.array(bounds))], [ids], [encoder.dtype.itemsize], [bounds[-1]]
            types = pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int32(), pa.int64()
            names = [c.split()[0] for c in SEGMENTS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types, strict=True)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = encoder(text or "") + end
                doc_ids.append(doc_id)
                pieces.append(ids)
                bounds.append(bounds[-1] + len(ids) // encoder.dtype.itemsize)
                if bounds[-1] >= SEGMENT_IDS:
                    yield segment_row()
                    doc_ids, pieces, bounds, segment = [], [], [0], segment + 1
        if doc_ids:
            yield segment_row()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(segments, SEGMENTS).write.parquet(path)


def segment_starts(store: DataFrame) -> DataFrame:
    """Per segment, how many ids of the whole store lie before it.

    Running sums within a file part are one window per part; only one total
    per part passes through the single task of the outer sum.
    """
    narrow = store.select("part", "segment", "n_ids")

    def before(ids: str, order: WindowSpec) -> Column:
        return F.coalesce(F.sum(ids).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = narrow.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    parts = parts.withColumn("part_start", before("ids", Window.orderBy("part")))
    within = before("n_ids", Window.partitionBy("part").orderBy("segment"))
    return narrow.withColumn("within", within).join(parts, "part").select(
        "part", "segment", (F.col("part_start") + F.col("within")).alias("segment_start")
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: doc_id, start (ids before it), n_tokens and ids_crc32 (ids as 32-bit integers)."""
    store = spark.read.parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                at = EliasFano(row["bounds"]).values()
                n = len(at) - 1
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, row["part"], np.int32)),
                        pa.array(np.full(n, row["segment"], np.int32)),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(at[:-1]),
                        pa.array(np.diff(at)),
                        pa.array(sums, pa.int64()),
                    ],
                    ["part", "segment", "doc_id", "at", "n_tokens", "ids_crc32"],
                )

    found = store.select("part", "segment", "doc_ids", "bounds", "ids", "id_bytes").mapInArrow(
        documents, "part int, segment int, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return found.join(segment_starts(store), ["part", "segment"]).select(
        "doc_id", (F.col("segment_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_ids(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document (of each row that carries ``doc_id``), read by selecting its two boundaries."""
    rows = spark.read.parquet(path).where(F.array_contains("doc_ids", doc_id)).toLocalIterator()
    found = []
    for row in rows:
        bounds, ids = EliasFano(row.bounds), np.frombuffer(row.ids, f"<u{row.id_bytes}")
        found += [ids[bounds.select(i) : bounds.select(i + 1)] for i, d in enumerate(row.doc_ids) if d == doc_id]
    return found
