"""The corpus operators applied to the tables of one folder: documents, labels, benchmark, embeddings, conversations.

Each function takes ``(spark, tables_dir)`` and returns one row per document,
vector, conversation or finding, with digests where the operator's own output
is a long text or a file.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.llm import chat, collocations, contamination, periodic_runs, pieces, quality, repeated_passages, sharding, surrogates, text_links, token_store, toxicity, vector_links
from coinledger.llm.storage import new_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_store_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a token store and read back where each lies and the checksum of its ids."""
    path = new_folder(spark, "token-store")
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        token_store.write_token_store(table(spark, tables_dir, "documents"), path, f.read())
    return token_store.read_documents(spark, path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards, and the shard each would have among 25."""
    return sharding.shard_documents(table(spark, tables_dir, "documents"), 24)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations and of the text under their loss masks."""
    done = chat.format_conversations(conversations.select("conv_id", "turn", "role", "text"))
    heard = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    learned = F.array_join(chat.learned_texts(F.col("formatted"), F.col("loss_spans")), "")
    return done.select("conv_id", "turns", "formatted", F.array_join(heard, "").alias("heard"), learned.alias("learned")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2("heard", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of two to five words that hold together best, for each language."""
    return collocations.collocations(table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many of its words lie in passages that occur earlier in the corpus, and a digest of the others."""
    done = repeated_passages.without_repeats(table(spark, tables_dir, "documents"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document how many periodic runs it has, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its near-duplicate class, how many documents it is linked with, and whether it represents its class."""
    return text_links.near_duplicates(table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, whole or slightly edited, with the item and the edit distance."""
    return contamination.find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the ids is held out from the examples to measure by."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    scored = toxicity.score_documents(docs, toxicity.fit_toxicity(docs, labels.where(~_held_out())))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", predicted, "evidence")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality; a fifth of the ids is held out from the examples to measure by."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    scored = quality.score_quality(docs, labels.where(~_held_out()))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector how many others are nearly equal to it, and its group of such vectors."""
    return vector_links.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def replaced_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their personal data replaced by surrogates."""
    return surrogates.with_surrogates(table(spark, tables_dir, "documents"), surrogate_key())


def surrogate_key() -> bytes:
    """The secret behind the surrogates: ``SURROGATE_KEY``, or a fixed one where nothing has to stay secret."""
    return os.environ.get("SURROGATE_KEY", "not secret").encode()


def documents_as_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as SentencePiece ids with merge dropout."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return pieces.encode_documents(table(spark, tables_dir, "documents").select("doc_id", "text"), f.read()).drop("text")
