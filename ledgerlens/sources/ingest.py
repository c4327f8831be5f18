"""Loads and exports: typed file reads, validated ingests, idempotent inserts and CSV/JSON sinks.

Every writer here takes its output location as an argument.  Re-running a
load gives the same table: the validated ingests overwrite their output and
the key-based loads insert only keys that are not yet present.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, StringType, StructField, StructType

from ledgerlens.operators.pnl import ACTUAL_COLUMNS, distinct_budget
from ledgerlens.sources.schemas import MEMBER_SHEET, PL_ACTUALS, PL_BUDGET


class LoadRejected(ValueError):
    """A load that failed validation as a whole; nothing was written."""

    def __init__(self, message: str, violations: dict):
        super().__init__(f"{message}: {violations}")
        self.violations = violations


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# ---------------------------------------------------------------------------
# File reads
# ---------------------------------------------------------------------------


def read_csv_folder(spark: SparkSession, folder: str, prefix: str, schema: StructType) -> DataFrame:
    """Union of the CSV files in ``folder`` (recursively) whose name starts with ``prefix``.

    Each file has a header row; columns are typed by ``schema`` and a row
    that does not fit it fails the read.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", f"{prefix}*")
        .option("recursiveFileLookup", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(folder)
    )


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A CSV file or folder with a header, typed by ``schema``; malformed rows fail the read."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def conform_table(df: DataFrame, types: dict, renames: dict | None = None, key: str | None = None) -> DataFrame:
    """Type a raw text table, rename its columns and drop rows whose key is NULL or blank."""
    renames = renames or {}
    out = df.select(*[F.col(c).cast(t).alias(renames.get(c, c)) for c, t in types.items()])
    if key:
        k = F.col(renames.get(key, key))
        out = out.filter(k.isNotNull() & (F.length(F.trim(k.cast("string"))) > 0))
    return out


# ---------------------------------------------------------------------------
# P&L ingests
# ---------------------------------------------------------------------------


def classify_postings(actuals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct postings with ``reject_reason``: the first failed rule, or NULL for a clean row.

    Rules in order: null branch, null amount, unknown account.
    """
    known = accounts.select("account_id", F.lit(True).alias("_known"))
    rows = actuals.select(*ACTUAL_COLUMNS).join(known, "account_id", "left")
    reason = (
        F.when(F.col("branch_id").isNull(), F.lit("null branch"))
        .when(F.col("amount").isNull(), F.lit("null amount"))
        .when(F.col("_known").isNull(), F.lit("unknown account"))
    )
    # Repeats go last, so that a filter on the reason leaves fewer rows to compare.
    rows = rows.select(*ACTUAL_COLUMNS, reason.alias("reject_reason")).distinct()
    return rows.select(*ACTUAL_COLUMNS, F.year("txn_date").alias("year"), "reject_reason")


def ingest_actuals(actuals: DataFrame, accounts: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write clean postings and quarantined rejects in one pass; return (clean path, rejects path).

    Rows are classified once and written with a ``quality`` partition
    (``clean`` or ``rejected``) above ``year``, so no row can land in both
    and the distinct step runs once.  The output is overwritten, so a rerun
    on the same input gives the same tables.
    """
    spark = actuals.sparkSession
    out = classify_postings(actuals, accounts).withColumn(
        "quality", F.when(F.col("reject_reason").isNull(), F.lit("clean")).otherwise(F.lit("rejected"))
    )
    # Every task writes its own files per (quality, year): repartitioning by
    # those few values would funnel a whole year through one task.
    (
        out.sortWithinPartitions("quality", "year", "txn_date")
        .write.mode("overwrite")
        .partitionBy("quality", "year")
        .parquet(out_dir)
    )
    return os.path.join(out_dir, "quality=clean"), os.path.join(out_dir, "quality=rejected")


def read_clean_actuals(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean actuals table written by :func:`ingest_actuals` (partitioned by year)."""
    if not path_exists(spark, clean_path):  # nothing was clean, so no such partition was written
        return spark.createDataFrame([], StructType([*(f for f in PL_ACTUALS.fields if f.name in ACTUAL_COLUMNS), StructField("year", IntegerType())]))
    df = spark.read.parquet(clean_path)
    return df.select(*ACTUAL_COLUMNS, F.col("year").cast("int"))


def ingest_budget(budget: DataFrame, branches: DataFrame, accounts: DataFrame, out_path: str) -> str:
    """Validate the monthly budget as a whole and write its distinct rows, or write nothing.

    The load is rejected when any row has a NULL, a period that is not its
    own zero-padded year and month, a month outside 1-12, an unknown branch
    or account, or when two distinct rows share period, branch and account.
    All checks run as one aggregation before anything is written.
    """
    rows = distinct_budget(budget)
    flagged = (
        rows.join(branches.select("branch_id", F.lit(True).alias("_b")), "branch_id", "left")
        .join(accounts.select("account_id", F.lit(True).alias("_a")), "account_id", "left")
    )
    any_null = None
    for c in PL_BUDGET.fieldNames():
        any_null = F.col(c).isNull() if any_null is None else (any_null | F.col(c).isNull())
    expected_period = F.format_string("%04d-%02d", F.col("year").cast("int"), F.col("month").cast("int"))
    per_key = flagged.groupBy("period", "branch_id", "account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(any_null.cast("int")).alias("nulls"),
        F.max((F.col("period") != expected_period).cast("int")).alias("bad_period"),
        F.max((~F.col("month").between(1, 12)).cast("int")).alias("bad_month"),
        F.max(F.col("_b").isNull().cast("int")).alias("unknown_branch"),
        F.max(F.col("_a").isNull().cast("int")).alias("unknown_account"),
    )
    checks = per_key.agg(
        F.coalesce(F.sum("nulls"), F.lit(0)).alias("rows_with_null"),
        F.coalesce(F.sum("bad_period"), F.lit(0)).alias("bad_period"),
        F.coalesce(F.sum("bad_month"), F.lit(0)).alias("bad_month"),
        F.coalesce(F.sum("unknown_branch"), F.lit(0)).alias("unknown_branch"),
        F.coalesce(F.sum("unknown_account"), F.lit(0)).alias("unknown_account"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("conflicting_rows"),
    ).first()
    violations = {k: int(v) for k, v in checks.asDict().items() if v}
    if violations:
        raise LoadRejected("budget load rejected", violations)
    rows.select(*PL_BUDGET.fieldNames()).write.mode("overwrite").parquet(out_path)
    return out_path


# ---------------------------------------------------------------------------
# One row per key
# ---------------------------------------------------------------------------


def one_row_per_key(batch: DataFrame, key: str) -> DataFrame:
    """One row per key: the row whose other columns are smallest in column order.

    ``min`` over a struct compares field by field; as an aggregate it is
    combined map-side, so a key repeated many times costs no hot task.
    """
    others = [c for c in batch.columns if c != key]
    if not others:
        return batch.distinct()
    picked = batch.groupBy(key).agg(F.min(F.struct(*others)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*batch.columns)


# ---------------------------------------------------------------------------
# Sinks
# ---------------------------------------------------------------------------


# By default the CSV writer strips spaces around texts.
AS_IS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_by_year(actuals: DataFrame, budget: DataFrame, out_dir: str) -> tuple[str, str]:
    """Clean actuals as one CSV folder per year and the budget as one CSV folder, with headers and ISO dates."""
    actual_dir = os.path.join(out_dir, "actual")
    budget_dir = os.path.join(out_dir, "budget")
    (
        actuals.select(
            F.col("txn_date").alias("date"),
            "branch_id",
            "account_id",
            "amount",
            F.year("txn_date").alias("year"),
        )
        .sortWithinPartitions("year", "date")
        .write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .options(**AS_IS)
        .partitionBy("year")
        .csv(actual_dir)
    )
    budget.select(*PL_BUDGET.fieldNames()).write.mode("overwrite").option("header", True).options(**AS_IS).csv(budget_dir)
    return actual_dir, budget_dir


def publish_results(
    results: dict[str, DataFrame], out_dir: str, refreshed_at: _dt.datetime | None = None, parallel_jobs: int = 4
) -> DataFrame:
    """Write each named result as JSON records stamped with one UTC refresh time.

    The results are independent, so up to ``parallel_jobs`` of them are
    written at once (Spark runs jobs submitted from several threads side by
    side), which keeps a cluster busy while small results finish.  Returns
    one row per result (name, records written, refresh time), read back from
    the written files.
    """
    from concurrent.futures import ThreadPoolExecutor

    refreshed_at = refreshed_at or _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    stamp = refreshed_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    paths = {name: os.path.join(out_dir, name) for name in results}

    def write(name: str) -> None:
        results[name].withColumn("refreshed_at", F.lit(stamp)).write.mode("overwrite").option("ignoreNullFields", False).json(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        for future in [pool.submit(write, name) for name in results]:
            future.result()
    summaries = []
    for name, df in results.items():
        summaries.append(
            df.sparkSession.read.text(paths[name]).agg(F.count(F.lit(1)).alias("records")).select(
                F.lit(name).alias("result"), "records", F.lit(stamp).alias("refreshed_at")
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def rejects_summary(actuals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Quarantined postings per reason and delivery file: distinct rows and their amount total."""
    rejected = classify_postings(actuals, accounts).filter(F.col("reject_reason").isNotNull())
    return rejected.groupBy("reject_reason", "source_file").agg(
        F.count(F.lit(1)).alias("rejected_rows"),
        F.sum("amount").cast("decimal(24,2)").alias("rejected_amount"),
    )


# The posting files' columns as delivered (header: date, branch_id, account_id, amount).
POSTING_FILE = StructType(
    [
        StructField("date", DateType()),
        StructField("branch_id", StringType()),
        StructField("account_id", IntegerType()),
        StructField("amount", DecimalType(14, 2)),
    ]
)

# Member workbook export headers, mapped to the member table's column names.
MEMBER_SHEET_HEADERS = {
    "Member ID": "member_id",
    "Full Name": "full_name",
    "Age Group": "age_group",
    "Gender": "gender",
    "State": "state",
    "Home Location": "home_location",
    "Membership Plan": "membership_plan",
    "Service Type": "service_type",
    "Has Personal Trainer": "has_personal_trainer",
    "Favourite Class": "favourite_class",
    "Referral Source": "referral_source",
    "Signup Date": "signup_date",
    "Churn Date": "churn_date",
    "Is Churned": "is_churned",
    "Churn Reason": "churn_reason",
    "Monthly Fee": "monthly_fee",
    "Total Revenue": "total_revenue",
    "Tenure Months": "tenure_months",
    "Avg Monthly Visits": "avg_monthly_visits",
    "Last Visit Days Ago": "last_visit_days_ago",
    "Satisfaction Score": "satisfaction_score",
    "NPS Score": "nps_score",
    "Payment Failures": "payment_failures",
}


def read_posting_files(spark: SparkSession, folder: str, prefix: str = "actual_") -> DataFrame:
    """Posting files (``actual_*.csv``) as the postings table; the file name becomes ``source_file``.

    ``loaded_at`` is the file's modification time, the closest thing a file
    delivery has to a load stamp.
    """
    raw = read_csv_folder(spark, folder, prefix, POSTING_FILE)
    return raw.select(
        F.col("date").alias("txn_date"),
        "branch_id",
        "account_id",
        "amount",
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )


def read_member_sheet(spark: SparkSession, path: str) -> DataFrame:
    """The member workbook's sheet exported as CSV: headers renamed, columns typed, blank ids dropped."""
    raw = spark.read.option("header", True).option("mode", "FAILFAST").csv(path)
    declared = {f.name: f.dataType for f in MEMBER_SHEET.fields}
    types = {header: declared[name] for header, name in MEMBER_SHEET_HEADERS.items()}
    return conform_table(raw, types, MEMBER_SHEET_HEADERS, key="Member ID")
