"""Table contracts: primary-key, not-null and foreign-key checks, and row counts.

Parquet does not enforce keys, so the declared contracts of the warehouse
tables are checked here.  Each table is scanned once for its key and
not-null counts (one aggregate, then unpivoted into rows) and each foreign
key is one anti-join; everything is unioned into one result, so a single
action runs all checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableContract:
    """Primary key, NOT NULL columns, foreign keys (column -> (table, column)), UNIQUE columns and defaults."""

    primary_key: str
    not_null: tuple = ()
    foreign_keys: dict = field(default_factory=dict)
    unique: tuple = ()
    defaults: dict = field(default_factory=dict)


def apply_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Fill NULLs with declared column defaults (for example a false flag or a zero count)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()})



# The declared contracts of the subscription and ledger tables.
WAREHOUSE_CONTRACTS = {
    "saas_subscriptions": TableContract(
        "subscription_key",
        ("subscription_key", "customer_key", "plan_key", "segment_key", "start_date_key", "status", "mrr",
         "contract_months", "is_churned", "is_trial"),
        {"plan_key": ("saas_plans", "plan_key"), "segment_key": ("saas_segments", "segment_key")},
    ),
    "saas_snapshots": TableContract(
        "snapshot_key",
        ("snapshot_key", "customer_key", "plan_key", "segment_key", "snapshot_date_key", "cohort_date_key", "status",
         "mrr", "cumulative_spend", "support_tickets", "logins_last_30d", "is_churned", "months_since_start"),
        {
            "plan_key": ("saas_plans", "plan_key"),
            "segment_key": ("saas_segments", "segment_key"),
            "customer_key": ("saas_subscriptions", "customer_key"),
        },
    ),
    "saas_plans": TableContract("plan_key"),
    "saas_segments": TableContract("segment_key"),
    "gl_entries": TableContract(
        "gl_key",
        ("gl_key", "account_key", "cost_center_key", "posting_date_key", "fiscal_period", "journal_id", "amount_usd",
         "scenario"),
        {"account_key": ("gl_accounts", "account_key"), "cost_center_key": ("cost_centers", "cost_center_key")},
    ),
    "gl_accounts": TableContract("account_key"),
    "cost_centers": TableContract("cost_center_key"),
}


def _key_and_null_checks(name: str, df: DataFrame, contract: TableContract) -> DataFrame:
    pk = contract.primary_key
    aggs = [
        (F.count(F.lit(1)) - F.count_distinct(pk) + F.count(F.when(F.col(pk).isNull(), 1))).alias("pk"),
    ]
    for c in contract.not_null:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"not_null:{c}"))
    for c in contract.unique:
        # A UNIQUE column may hold several NULLs; repeated non-NULL values are violations.
        aggs.append((F.count(c) - F.count_distinct(c)).alias(f"unique:{c}"))
    one_row = df.agg(*aggs)
    rules = one_row.columns
    return one_row.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"`{r}`").cast("bigint").alias("violations")) for r in rules])
        ).alias("r")
    ).select(F.lit(name).alias("table_name"), "r.rule", "r.violations")


def _fk_check(name: str, df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    # Child values are counted first, so a value held by a large share of the
    # rows reaches the anti-join as a single row.
    values = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    orphans = values.join(keys, column, "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("table_name"), F.lit(f"fk:{column}").alias("rule"), "violations"
    )


def check_constraints(tables: dict[str, DataFrame], contracts: dict[str, TableContract] = WAREHOUSE_CONTRACTS) -> DataFrame:
    """One row per table and rule with its violation count; rules without violations are listed too.

    For a key: rows minus distinct key values plus rows with a NULL key.  For
    not-null: the NULL count (after column defaults are applied).  For a
    unique column: non-NULL values that repeat.  For a foreign key: non-NULL
    values with no match in the parent (a NULL foreign key passes).
    """
    parts = []
    for name, contract in contracts.items():
        df = apply_defaults(tables[name], contract.defaults) if contract.defaults else tables[name]
        parts.append(_key_and_null_checks(name, df, contract))
        for column, (parent, parent_column) in contract.foreign_keys.items():
            parts.append(_fk_check(name, df, column, tables[parent], parent_column))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every table as stored (repeated and invalid rows included)."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _load(spark, root, names):
    from ledgerlens.sources.tables import load_table

    return {n: load_table(spark, root, n) for n in names}


def warehouse_constraint_check_job(spark, root):
    names = ("saas_subscriptions", "saas_snapshots", "saas_plans", "saas_segments", "gl_entries", "gl_accounts", "cost_centers")
    return check_constraints(_load(spark, root, names))


def table_row_counts_job(spark, root):
    from ledgerlens.sources.schemas import DOMAIN_TABLES

    return table_row_counts(_load(spark, root, DOMAIN_TABLES))
