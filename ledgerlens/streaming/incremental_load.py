"""Incremental ingest of daily postings as files arrive (Structured Streaming).

New posting files are read as a stream with a declared schema.  Each
micro-batch is cleaned with the same rules as the batch ingest and appended
to the clean actuals table; invalid rows go to a rejects table.  A batch takes
all waiting files up to ``BATCH_BYTES``, as every batch has fixed costs: a
backlog of small files takes a few batches, not one per file.

Exactly-once without streaming state:

* Progress (which files belong to which batch) is kept in the query's
  checkpoint, so a restart resumes after the last committed batch and a
  batch that was running when the job stopped is replayed with the same files.
* Each batch writes only its own ``load_batch=<id>`` partitions with dynamic
  partition overwrite, so a replayed batch replaces its own partial output
  instead of adding to it.
* A row already loaded by an earlier batch is dropped by an anti-join
  against the table itself (batches with a smaller id only), which keeps the
  de-duplication state in the table rather than in memory.  Only the years
  present in the batch are read (partition pruning) and, within them, only
  row groups overlapping the batch's date range (files are written sorted
  by date), so the check reads a small slice of a large table.

No watermark is used: a late adjustment is loaded whenever it arrives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ledgerlens.operators.pnl import ACTUAL_COLUMNS
from ledgerlens.sources.ingest import classify_postings, path_exists
from ledgerlens.sources.schemas import PL_ACTUALS

CLEAN, REJECTS = "clean", "rejects"
BATCH_BYTES = 1 << 30

CLEAN_SCHEMA = StructType(
    PL_ACTUALS.fields + [StructField("year", IntegerType()), StructField("load_batch", LongType())]
)
REJECTS_SCHEMA = StructType(
    PL_ACTUALS.fields
    + [StructField("year", IntegerType()), StructField("reject_reason", StringType()), StructField("load_batch", LongType())]
)


def stream_path(source: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-match glob."""
    if source.endswith(".parquet") and os.path.isfile(source):
        return source[:-1] + "[" + source[-1] + "]"
    return source


def _earlier(spark: SparkSession, path: str, schema: StructType, batch_id: int, years, lo, hi) -> DataFrame | None:
    """Rows loaded by earlier batches that could equal a row of this batch.

    Only the batch's years (partition pruning) and its date range (row-group
    statistics, as each file is sorted by date) are read.
    """
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).filter(
        F.col("year").isin(list(years))
        & F.col("txn_date").between(F.lit(lo), F.lit(hi))
        & (F.col("load_batch") < batch_id)
    )


def _without(rows: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The postings of ``rows`` that are not in ``seen``; NULLs equal each other."""
    if seen is None:
        return rows
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in ACTUAL_COLUMNS]
    return rows.alias("new").join(seen.alias("seen"), same, "left_anti")


def load_batch(batch: DataFrame, batch_id: int, accounts: DataFrame, target: str) -> None:
    """Clean one micro-batch and append it (idempotently per batch id) to the clean and rejects tables."""
    spark = batch.sparkSession
    span = batch.agg(
        F.min("txn_date").alias("lo"), F.max("txn_date").alias("hi"), F.collect_set(F.year("txn_date")).alias("years")
    ).first()
    if span.lo is None:
        return
    # The files are read once for each table: their scan costs less than keeping all classified rows.
    rows = classify_postings(batch, accounts).withColumn("load_batch", F.lit(batch_id).cast("long"))
    clean = rows.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejects = rows.filter(F.col("reject_reason").isNotNull())
    # Only the partitions of this batch are replaced.  No repartition by year: a year can
    # hold a third of the rows, so every task writes its own files for the years it holds.
    for table, name, schema, parts in (
        (clean, CLEAN, CLEAN_SCHEMA, ["year", "load_batch"]),
        (rejects, REJECTS, REJECTS_SCHEMA, ["load_batch"]),
    ):
        path = os.path.join(target, name)
        new = _without(table, _earlier(spark, path, schema, batch_id, span.years, span.lo, span.hi))
        new.sortWithinPartitions("year", "txn_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def posting_stream(spark: SparkSession, source: str, file_format: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """New posting files under ``source`` as a stream of postings, in batches of ``BATCH_BYTES`` or of a number of files.

    ``parquet`` files carry the postings table's own columns.  ``csv`` files
    are the ledger's delivery files (header ``date,branch_id,account_id,amount``);
    their file name becomes ``source_file`` and their modification time
    ``loaded_at``.  Files in nested folders are included.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.option(*limit).option("recursiveFileLookup", "true")
    if file_format == "parquet":
        return reader.schema(PL_ACTUALS).parquet(stream_path(source))
    if file_format == "csv":
        from ledgerlens.sources.ingest import POSTING_FILE

        raw = reader.schema(POSTING_FILE).option("header", True).option("pathGlobFilter", "*.csv").csv(source)
        return raw.select(
            F.col("date").alias("txn_date"),
            "branch_id",
            "account_id",
            "amount",
            F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("source_file"),
            F.col("_metadata.file_modification_time").alias("loaded_at"),
        )
    raise ValueError(f"unsupported posting file format: {file_format}")


def incremental_load(
    spark: SparkSession,
    source: str,
    accounts: DataFrame,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_format: str = "parquet",
):
    """Start the stream from ``source`` into ``target``; returns the streaming query.

    With ``available_now`` the query processes every file present, in
    batches of ``BATCH_BYTES`` or of ``max_files_per_trigger`` files, and then
    stops; otherwise it keeps running and picks up new files as they land.
    """
    stream = posting_stream(spark, source, file_format, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: load_batch(df, bid, accounts, target))
        .option("checkpointLocation", checkpoint)
        .queryName(f"actuals_incremental_{abs(hash(target)) % 10_000}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_loaded_actuals(spark: SparkSession, target: str) -> DataFrame:
    """The clean actuals table as loaded so far (without the batch bookkeeping column)."""
    df = spark.read.schema(CLEAN_SCHEMA).parquet(os.path.join(target, CLEAN))
    return df.select(*ACTUAL_COLUMNS, F.col("year").cast("int"))


def pl_actuals_incremental_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the postings under ``root`` into the clean actuals table and return it.

    Table and progress stay where they are between runs: a run that was stopped
    is resumed, and a repeated one adds only what is new.
    """
    from ledgerlens.plans.loads import job_folder
    from ledgerlens.sources.tables import load_table, table_path

    run = job_folder(spark, "pl_actuals_incremental", root)
    query = incremental_load(
        spark,
        table_path(root, "pl_actuals"),
        load_table(spark, root, "pl_accounts"),
        os.path.join(run, "table"),
        os.path.join(run, "progress"),
    )
    query.awaitTermination()
    return read_loaded_actuals(spark, os.path.join(run, "table"))
