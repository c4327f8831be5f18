"""Declared schemas of the tables the library reads.

Each table is read with its schema rather than an inferred one, so that a file
with a drifted type fails at the scan instead of producing a wrong report.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in cols])


S, I, L, D, B, DT, TS, SH = (
    StringType(),
    IntegerType(),
    LongType(),
    DoubleType(),
    BooleanType(),
    DateType(),
    TimestampType(),
    ShortType(),
)


def money(p: int) -> DecimalType:
    return DecimalType(p, 2)


# P&L: daily actual postings, monthly budget and their dimensions.
PL_ACTUALS = _schema(
    ("txn_date", DT, False),
    ("branch_id", S, True),
    ("account_id", I, False),
    ("amount", money(14), True),
    ("source_file", S, False),
    ("loaded_at", TS, False),
)
PL_BUDGET = _schema(
    ("period", S, False),
    ("year", SH, False),
    ("month", SH, False),
    ("branch_id", S, False),
    ("account_id", I, False),
    ("budget_amount", money(14), False),
)
PL_ACCOUNTS = _schema(
    ("account_id", I, False),
    ("account_code", S, False),
    ("account_name", S, False),
    ("category", S, False),
    ("subcategory", S, False),
    ("p_l_sign", SH, False),
)
PL_BRANCHES = _schema(
    ("branch_id", S, False),
    ("branch_name", S, False),
    ("region", S, False),
    ("city", S, True),
    ("branch_type", S, False),
    ("opened_year", SH, True),
)

# Membership: the member workbook's one sheet as exported.
MEMBER_SHEET = _schema(
    ("member_id", S, True),
    ("full_name", S, True),
    ("age_group", S, True),
    ("gender", S, True),
    ("state", S, True),
    ("home_location", S, True),
    ("membership_plan", S, True),
    ("service_type", S, True),
    ("has_personal_trainer", S, True),
    ("favourite_class", S, True),
    ("referral_source", S, True),
    ("signup_date", DT, True),
    ("churn_date", DT, True),
    ("is_churned", S, True),
    ("churn_reason", S, True),
    ("monthly_fee", D, True),
    ("total_revenue", D, True),
    ("tenure_months", I, True),
    ("avg_monthly_visits", I, True),
    ("last_visit_days_ago", I, True),
    ("satisfaction_score", I, True),
    ("nps_score", I, True),
    ("payment_failures", I, True),
)

# Warehouse: SaaS subscriptions, monthly snapshots and the general ledger.
SAAS_PLANS = _schema(
    ("plan_key", I, False),
    ("plan_id", S, False),
    ("plan_name", S, False),
    ("billing_cycle", S, False),
    ("monthly_price", DecimalType(10, 2), False),
    ("tier", S, False),
)
SAAS_SEGMENTS = _schema(
    ("segment_key", I, False),
    ("segment_id", S, False),
    ("segment_name", S, False),
    ("industry", S, False),
    ("employee_range", S, False),
)
SAAS_SUBSCRIPTIONS = _schema(
    ("subscription_key", L, False),
    ("customer_key", L, False),
    ("plan_key", I, False),
    ("segment_key", I, False),
    ("start_date_key", I, False),
    ("end_date_key", I, True),
    ("status", S, False),
    ("churn_reason", S, True),
    ("mrr", money(12), False),
    ("contract_months", I, False),
    ("is_churned", B, False),
    ("is_trial", B, False),
    ("churn_date_key", I, True),
)
SAAS_SNAPSHOTS = _schema(
    ("snapshot_key", L, False),
    ("customer_key", L, False),
    ("plan_key", I, False),
    ("segment_key", I, False),
    ("snapshot_date_key", I, False),
    ("cohort_date_key", I, False),
    ("status", S, False),
    ("mrr", money(12), False),
    ("cumulative_spend", money(14), False),
    ("support_tickets", I, False),
    ("logins_last_30d", I, False),
    ("feature_usage_score", DecimalType(5, 2), True),
    ("is_churned", B, False),
    ("months_since_start", I, False),
)
GL_ACCOUNTS = _schema(
    ("account_key", I, False),
    ("account_code", S, False),
    ("account_name", S, False),
    ("account_type", S, False),
    ("pl_category", S, False),
    ("pl_line", S, False),
    ("is_debit_normal", B, False),
    ("display_order", I, False),
)
COST_CENTERS = _schema(
    ("cost_center_key", I, False),
    ("cost_center_id", S, False),
    ("cost_center_name", S, False),
    ("department", S, False),
    ("division", S, False),
    ("region", S, False),
)
GL_ENTRIES = _schema(
    ("gl_key", L, False),
    ("account_key", I, False),
    ("cost_center_key", I, False),
    ("product_key", I, True),
    ("posting_date_key", I, False),
    ("fiscal_period", S, False),
    ("journal_id", S, False),
    ("description", S, True),
    ("amount_usd", money(18), False),
    ("scenario", S, False),
)

SCHEMAS: dict[str, StructType] = {
    "pl_actuals": PL_ACTUALS,
    "pl_budget": PL_BUDGET,
    "pl_accounts": PL_ACCOUNTS,
    "pl_branches": PL_BRANCHES,
    "member_sheet": MEMBER_SHEET,
    "saas_plans": SAAS_PLANS,
    "saas_segments": SAAS_SEGMENTS,
    "saas_subscriptions": SAAS_SUBSCRIPTIONS,
    "saas_snapshots": SAAS_SNAPSHOTS,
    "gl_accounts": GL_ACCOUNTS,
    "cost_centers": COST_CENTERS,
    "gl_entries": GL_ENTRIES,
}

# The tables of the three business areas, in a stable order.
DOMAIN_TABLES = tuple(SCHEMAS)
