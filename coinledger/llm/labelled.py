"""A bounded, repeatable sample of labelled documents to fit a model on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, at_most: int) -> DataFrame:
    """doc_id, text and label (0 or 1) of up to ``at_most`` labelled documents, chosen by a hash of the id.

    Null labels are left out; of repeated ones the larger counts. The chosen
    ids are sent to all tasks (``at_most`` bounds them), so texts stay in place.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(at_most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
