"""From raw documents to shuffled training shards, in five stages.

Each stage takes what the one before it kept, written as Parquet and read again,
so a failed stage starts over from a finished table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.decontamination import drop_leaks
from ledgerlens.llm.mixing import mixed_documents
from ledgerlens.llm.sharding import write_shards
from ledgerlens.llm.simhash import drop_near_duplicates
from ledgerlens.llm.toxicity import drop_toxic, train_toxicity
from ledgerlens.session import materialize, scratch_path
from ledgerlens.sources.tables import load_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on all labels finds toxic."""
    return drop_toxic(docs, train_toxicity(docs, load_table(spark, sf_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_leaks(docs, load_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents in random order into shards; adds shard and slot."""
    return write_shards(docs, scratch_path(spark, f"corpus-{uuid.uuid4().hex[:12]}"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in a folder; returns the sharded corpus."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
