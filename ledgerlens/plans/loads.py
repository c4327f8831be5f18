"""Load jobs: validated ingests, idempotent inserts and exports, end to end.

Each job reads the source tables under a folder, writes its output under a
fresh folder inside the session's shared checkpoint folder
(``spark.checkpoint.dir``) and returns the written table read back, so the
result is what a downstream reader would see.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, StringType, StructField, StructType

from ledgerlens.operators.orders import checked_lines, valid_lines
from ledgerlens.operators.pnl import clean_actuals, distinct_budget
from ledgerlens.session import scratch_path
from ledgerlens.sources import ingest
from ledgerlens.sources.parted_table import merge_by_key, read_parts
from ledgerlens.sources.schemas import PL_BUDGET
from ledgerlens.sources.tables import load_table, load_tables

ACTUAL_CSV = StructType(
    [
        StructField("date", DateType()),
        StructField("branch_id", StringType()),
        StructField("account_id", IntegerType()),
        StructField("amount", DecimalType(14, 2)),
        StructField("year", IntegerType()),
    ]
)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of a job."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def job_folder(spark: SparkSession, name: str, root: str) -> str:
    """The output folder that every run of a job over the tables in ``root`` shares."""
    return scratch_path(spark, f"{name}-{hashlib.sha256(root.encode()).hexdigest()[:12]}")


def pl_actuals_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the daily postings: clean table partitioned by year plus quarantined rejects; a rerun overwrites both."""
    out = job_folder(spark, "pl_actuals_ingest", root)
    clean_path, _ = ingest.ingest_actuals(load_table(spark, root, "pl_actuals"), load_table(spark, root, "pl_accounts"), out)
    return ingest.read_clean_actuals(spark, clean_path)


def pl_budget_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate the monthly budget whole and write its distinct rows."""
    out = run_folder(spark, "pl_budget_ingest")
    ingest.ingest_budget(
        load_table(spark, root, "pl_budget"),
        load_table(spark, root, "pl_branches"),
        load_table(spark, root, "pl_accounts"),
        out,
    )
    return spark.read.schema(PL_BUDGET).parquet(out)


def export_report(spark: SparkSession, actual_dir: str, budget_dir: str) -> DataFrame:
    """Rows and amount total per written dataset, read back from the CSV files."""
    actual = ingest.read_typed_csv(spark, actual_dir, ACTUAL_CSV)
    budget = ingest.read_typed_csv(spark, budget_dir, PL_BUDGET)
    per_year = actual.groupBy("year").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("amount").cast(DecimalType(24, 2)).alias("total_amount")
    )
    a = per_year.select(
        F.concat(F.lit("actual_"), F.col("year").cast("string")).alias("dataset"), "row_count", "total_amount"
    )
    b = budget.agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("budget_amount").cast(DecimalType(24, 2)).alias("total_amount")
    ).select(F.lit("budget").alias("dataset"), "row_count", "total_amount")
    return a.unionByName(b)


def pl_yearly_csv_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Export clean actuals per year and the distinct budget as CSV, and report what was written."""
    out = run_folder(spark, "pl_yearly_csv_export")
    actuals = clean_actuals(load_table(spark, root, "pl_actuals"), load_table(spark, root, "pl_accounts"))
    budget = distinct_budget(load_table(spark, root, "pl_budget"))
    actual_dir, budget_dir = ingest.write_csv_by_year(actuals, budget, out)
    return export_report(spark, actual_dir, budget_dir)


def _load_twice(spark: SparkSession, batch: DataFrame, key: str, name: str) -> DataFrame:
    target = run_folder(spark, name)
    merge_by_key(batch, target, key, reset=True)
    merge_by_key(batch, target, key)
    return read_parts(spark, target, batch.schema)


def subscription_idempotent_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Insert-or-ignore the subscriptions into an empty target, twice; the second load adds nothing."""
    return _load_twice(spark, load_table(spark, root, "saas_subscriptions"), "subscription_key", "subscriptions")


def snapshot_idempotent_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Insert-or-ignore the monthly snapshots by key, twice; one row per snapshot key remains."""
    return _load_twice(spark, load_table(spark, root, "saas_snapshots"), "snapshot_key", "snapshots")


def pl_rejects_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts of quarantined postings per reason and delivery file."""
    return ingest.rejects_summary(load_table(spark, root, "pl_actuals"), load_table(spark, root, "pl_accounts"))


def load_orders(lines: DataFrame, products: DataFrame, suppliers: DataFrame, target: str) -> DataFrame:
    """Bring an export of sales-order lines into the order table under ``target`` and return the valid orders.

    ``orders`` holds the latest version of every line as exported; a load
    rewrites only the parts whose lines changed, and exports may arrive in any
    order or again.  Whether a line is valid and what its product earns depends
    on today's products and suppliers, so both are worked out when the table is
    read: a line set aside counts as soon as its product is known.  The lines
    set aside now are written to ``rejected`` with their reason.
    """
    spark, table = lines.sparkSession, os.path.join(target, "orders")
    merge_by_key(lines, table, "so_key", version="updated_at")
    checked = checked_lines(read_parts(spark, table, lines.schema), products, suppliers, latest=True)
    checked.where("reject_reason is not null").write.mode("overwrite").parquet(os.path.join(target, "rejected"))
    return valid_lines(checked)


def sales_order_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the exported sales-order lines into the order table and return its valid orders."""
    export = load_tables(spark, root, "sc_orders", "sc_products", "sc_suppliers")
    return load_orders(*export, job_folder(spark, "sales_orders", root))
