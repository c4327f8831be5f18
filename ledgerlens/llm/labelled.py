"""Bounded samples of labelled documents, from which the text classifiers learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def fold(doc_id, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def learning_sample(docs: DataFrame, labels: DataFrame, target: str, rows_per_class: int) -> DataFrame:
    """(doc_id, label, weight, text) of about ``rows_per_class`` labelled documents of each class.

    Rows are chosen by a hash of doc_id, so reruns agree.  weight is the number
    of labelled rows that each one stands for.  The chosen labels are few, so
    the documents are read once and not shuffled.  Null labels are ignored.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col(target).cast("int").alias("label")).where("label in (0, 1)")
    share = F.greatest(F.count("*") / rows_per_class, F.lit(1.0)).alias("weight")
    classes = labels.groupBy("label").agg(share)
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("weight") < 1_000_000
    few = labels.join(F.broadcast(classes), "label").where(chosen)  # two classes
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return materialize(texts.join(F.broadcast(few), "doc_id"), "sample")  # at most about 2 * rows_per_class labels
