"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, tables_dir)``, where ``docs`` are the documents
that the stage before it kept, and returns those it keeps. ``run`` writes each
result to shared storage and reads it again, so that a lost executor costs no
more than its part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinledger.llm import contamination, pieces, surrogates, text_links, toxicity
from coinledger.llm.queries import new_folder, surrogate_key, table, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents whose nearest labelled examples are toxic."""
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, table(spark, tables_dir, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    copies = text_links.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return contamination.without_passages(docs, table(spark, tables_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by surrogates; ``n_chars`` follows the new text."""
    replaced = surrogates.with_surrogates(docs, surrogate_key())
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's SentencePiece ids."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return pieces.encode_documents(docs, f.read())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("token pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
