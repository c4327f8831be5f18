"""Monthly P&L totals kept up to date as posting files arrive.

Each micro-batch is cleaned and freed of postings loaded before, as in
:mod:`ledgerlens.streaming.incremental_load`.  What remains is summed per month,
branch and account, and the sums are added to the totals of the months they
touch.  Every month is a part of the totals table: a late posting rewrites its
own month, and other months are neither read nor written.

A batch is added once.  The totals table names the last batch it holds in the
same commit that holds its sums, so a batch replayed after a stop is skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from ledgerlens.functions.expr import year_month
from ledgerlens.plans.loads import job_folder
from ledgerlens.sources.ingest import path_exists
from ledgerlens.sources.parted_table import PART, commit_note, read_parts, replace_parts
from ledgerlens.sources.tables import load_table, table_path
from ledgerlens.streaming.incremental_load import CLEAN, CLEAN_SCHEMA, load_batch, posting_stream

TOTALS = (
    StructType()
    .add("period", "string")
    .add("branch_id", "string")
    .add("account_id", "integer")
    .add("postings", "long")
    .add("actual_amount", DecimalType(24, 2))
    .add("last_loaded_at", "timestamp")
)
KEYS = ("period", "branch_id", "account_id")


def _period(date: str) -> Column:
    return year_month(F.year(date), F.month(date)).alias("period")


def monthly_totals(postings: DataFrame) -> DataFrame:
    """Clean postings summed per month, branch and account."""
    totals = postings.groupBy(F.trunc("txn_date", "month").alias("_month"), "branch_id", "account_id").agg(
        F.count("*").alias("postings"), F.sum("amount").cast("decimal(24,2)").alias("actual_amount"), F.max("loaded_at").alias("last_loaded_at")
    )
    return totals.select(_period("_month"), *TOTALS.names[1:])


def add_batch(spark: SparkSession, target: str, batch_id: int) -> None:
    """Add the sums of one loaded batch to the totals under ``target``; a batch that they hold already changes nothing."""
    postings, totals = os.path.join(target, "postings", CLEAN), os.path.join(target, "totals")
    last = commit_note(spark, totals)
    if (last is not None and int(last) >= batch_id) or not path_exists(spark, postings):
        return
    loaded = spark.read.schema(CLEAN_SCHEMA).parquet(postings).where(F.col("load_batch") == batch_id)
    new = monthly_totals(loaded)
    months = loaded.select(F.trunc("txn_date", "month").alias("_month")).distinct()
    periods = [r[0] for r in months.select(_period("_month")).collect()]  # one row per month
    if periods:
        sums = (F.sum("postings"), F.sum("actual_amount").cast("decimal(24,2)"), F.max("last_loaded_at"))
        merged = new.unionByName(read_parts(spark, totals, TOTALS, periods)).groupBy(*KEYS).agg(*(s.alias(n) for s, n in zip(sums, TOTALS.names[3:])))
        replace_parts(merged.withColumn(PART, F.col("period")), totals, periods, note=str(batch_id))


def refresh_totals(spark: SparkSession, source: str, accounts: DataFrame, target: str, max_files_per_trigger: int | None = None):
    """Start the stream that adds new posting files under ``source`` to the totals and then stops; returns the query.

    Files are taken oldest first.  A later call resumes where this one ended.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        load_batch(batch, batch_id, accounts, os.path.join(target, "postings"))
        add_batch(batch.sparkSession, target, batch_id)

    stream = posting_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return stream.writeStream.foreachBatch(load).option("checkpointLocation", os.path.join(target, "progress")).trigger(availableNow=True).start()


def read_totals(spark: SparkSession, target: str) -> DataFrame:
    return read_parts(spark, os.path.join(target, "totals"), TOTALS)


def pl_rollup_refresh_job(spark, root):
    """Bring the monthly totals up to date with the postings under ``root`` and return them."""
    target = job_folder(spark, "pl_rollup", root)
    refresh_totals(spark, table_path(root, "pl_actuals"), load_table(spark, root, "pl_accounts"), target).awaitTermination()
    return read_totals(spark, target)
