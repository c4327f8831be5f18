"""Shuffle documents into training shards in two passes.

The first pass scatters the records by a seeded hash into buckets small enough
for memory; the second puts each bucket into random order (Spark's ``shuffle``
is a Fisher-Yates shuffle) and writes it.  Counting the buckets beforehand tells
where each begins in the overall order, so shards are cut at exact positions and
their row counts differ by at most one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import load_table

SHARDS = 24
BUCKET_BYTES = 8 << 20
#: Beyond this many buckets, a task takes several of them, one after another.
MAX_TASKS = 20_000


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = 11, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows to ``path`` as Parquet, one folder per shard, and return the table read back.

    Adds shard (0 to shards - 1) and slot (the row's place in its shard, from 0
    without gaps); input columns of these names are replaced.  Every row is kept,
    repeated rows too.  Null and very long texts are rows like others; a bucket
    holds at least one row whatever its size.  An empty table gives empty shards.
    """
    docs = docs.drop("shard", "slot")
    total, all_bytes = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = int((all_bytes + 64 * total) // bucket_bytes + 1)
    # Rows that share a doc_id, or have none, are scattered by their text.
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).cast("int").alias("bucket")

    sizes = docs.select(bucket).groupBy("bucket").count()
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))

    records = docs.select(bucket, F.struct("doc_id", F.struct(*docs.columns).alias("row")).alias("record"))
    filled = records.repartition(min(buckets, MAX_TASKS), "bucket").groupBy("bucket").agg(F.sort_array(F.collect_list("record")).alias("records"))
    dealt = filled.join(bases, "bucket").select("base", F.posexplode(F.shuffle("records", F.lit(seed))).alias("at", "record"))
    place = F.col("base") + F.col("at")
    shard = F.floor(place * shards / F.lit(max(total, 1))).cast("int")
    rows = dealt.select("record.row.*", place.alias("slot"), shard.alias("shard"))
    first = F.ceil(F.col("shard") * F.lit(total) / shards)
    rows = rows.withColumn("slot", (F.col("slot") - first).cast("long"))
    rows.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def shard_digest(rows: DataFrame) -> DataFrame:
    """What a written shard row holds: doc_id, size in bytes (8 for the id), CRC-32 of the text, and its place.

    law names what the shards hold even: ``rows``, the number of rows.
    grown_shard is null: where a row goes depends on all rows, not on its id alone.
    """
    text = F.coalesce("text", F.lit(""))
    return rows.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def document_sharding_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents into shuffled shards and list what each holds."""
    path = scratch_path(spark, f"shards-{uuid.uuid4().hex[:12]}")
    return shard_digest(write_shards(load_table(spark, root, "documents"), path))
