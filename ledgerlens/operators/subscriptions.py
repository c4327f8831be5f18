"""SaaS subscription analytics: churn, cohort retention, MRR and risk.

Inputs are the subscription lifecycle fact (one row per subscription), the
monthly customer snapshot fact and the plan and segment dimensions.  Date
keys are ``yyyymmdd`` integers.

"Latest" is the greatest snapshot month among non-churned rows: churned
customers keep rows after they churn (at full MRR), so the overall latest
month could hold churned rows only.

Scale notes: snapshots grow with customers x months.  Distinct counts are
computed as a two-level aggregation (first per group and customer, then per
group), which keeps partial aggregation in play for a customer or month that
holds a large share of the rows.  The latest month is a one-row aggregate
joined back as an equi-join, which Catalyst broadcasts (one row).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions.expr import count_if, date_from_key, first_match, key_from_date, month_index, pct, ratio, sum_if, year_month
from ledgerlens.sources.tables import load_table

# Snapshot horizon and the as-of date of the subscription data.
AS_OF = _dt.date(2025, 6, 30)
HORIZON_MONTHS = 24



def dec(p: int, s: int) -> DecimalType:
    return DecimalType(p, s)


def distinct_snapshots(snapshots: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Snapshots with exact repeated rows removed.

    ``deduplicated=True`` declares that the input already holds distinct rows
    (for example a de-duplicated table written once and shared by several
    reports), which saves the shuffle.
    """
    return snapshots if deduplicated else snapshots.distinct()


def latest_active(snapshots: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Non-churned distinct snapshot rows of the latest month that has any."""
    snaps = distinct_snapshots(snapshots, deduplicated).filter(~F.col("is_churned"))
    latest = snaps.agg(F.max("snapshot_date_key").alias("snapshot_date_key"))
    return snaps.join(latest, "snapshot_date_key")


# ---------------------------------------------------------------------------
# Derived tables
# ---------------------------------------------------------------------------


def subscription_lifecycle(subs: DataFrame) -> DataFrame:
    """Status from the churn flag; contract end = start + 30 days per contract month, churned rows only."""
    start = date_from_key("start_date_key")
    end = F.date_add(start, F.col("contract_months") * 30)
    return subs.select(
        "subscription_key",
        "start_date_key",
        F.when(F.col("is_churned"), F.lit("Churned")).otherwise(F.lit("Active")).alias("status"),
        F.when(F.col("is_churned"), key_from_date(end)).alias("contract_end_date_key"),
        "churn_date_key",
    )


def expand_monthly_snapshots(subs: DataFrame, as_of: _dt.date = AS_OF, months: int = HORIZON_MONTHS) -> DataFrame:
    """One row per subscription and month start, from the signup month for up to ``months`` months.

    Rows stop at ``as_of``.  A churned subscription is flagged churned from the
    first of its churn month onward and keeps its MRR; cumulative spend grows
    by one MRR per month, after churn too.  Each subscription is expanded by
    ``explode(sequence)`` inside its own task: no shuffle.
    """
    signup_month = F.trunc(date_from_key("start_date_key"), "month")
    last_k = F.least(
        F.lit(months - 1),
        F.lit(as_of.year * 12 + as_of.month - 1) - month_index(F.year(signup_month), F.month(signup_month)),
    )
    churn_month = F.trunc(date_from_key("churn_date_key"), "month")
    rows = (
        subs.select(
            "subscription_key",
            "customer_key",
            "is_churned",
            "mrr",
            signup_month.alias("cohort_date"),
            churn_month.alias("churn_month"),
            last_k.alias("last_k"),
        )
        .filter(F.col("last_k") >= 0)
        .withColumn("months_since_start", F.explode(F.sequence(F.lit(0), F.col("last_k"))))
        .withColumn("snapshot_date", F.add_months("cohort_date", F.col("months_since_start")))
    )
    churned_now = F.coalesce(
        F.col("is_churned") & (F.col("snapshot_date") >= F.col("churn_month")), F.lit(False)
    )
    return rows.select(
        "subscription_key",
        "customer_key",
        "snapshot_date",
        "cohort_date",
        F.col("months_since_start").cast("int"),
        churned_now.alias("is_churned"),
        F.when(churned_now, F.lit("Churned")).otherwise(F.lit("Active")).alias("status"),
        "mrr",
        (F.col("mrr") * (F.col("months_since_start") + 1)).cast(dec(14, 2)).alias("cumulative_spend"),
    )


# ---------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------


def monthly_churn_rate(snapshots: DataFrame, plans: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per snapshot month and plan tier: distinct customers, churned rows, churn rate and MRR.

    Churned customers stay in later months, so the rate is the share churned so far.
    """
    per_customer = (
        distinct_snapshots(snapshots, deduplicated)
        .join(plans.select("plan_key", "tier"), "plan_key")
        .groupBy("snapshot_date_key", "tier", "customer_key")
        .agg(count_if(F.col("is_churned")).alias("churned"), F.sum("mrr").alias("mrr"))
    )
    month = date_from_key("snapshot_date_key")
    return (
        per_customer.groupBy("snapshot_date_key", "tier")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.sum("churned").alias("churned_customers"),
            F.sum("mrr").alias("total_mrr"),
        )
        .select(
            F.year(month).alias("year"),
            F.month(month).alias("month_num"),
            F.date_format(month, "MMMM").alias("month_name"),
            F.date_format(month, "yyyy-MM").alias("year_month"),
            "tier",
            "total_customers",
            F.col("churned_customers").cast("bigint"),
            pct("churned_customers", "total_customers", 2).cast(dec(18, 2)).alias("churn_rate_pct"),
            F.round("total_mrr", 2).cast(dec(22, 2)).alias("total_mrr"),
        )
    )


def cohort_retention(snapshots: DataFrame, max_offset: int = 12, deduplicated: bool = False) -> DataFrame:
    """Distinct active customers per signup cohort and month offset, as a share of offset 0.

    Cohorts without an offset-0 active customer produce no rows; empty cells
    are absent, not 0.  The offset-0 size is a window over each cohort's
    (at most ``max_offset + 1``) aggregated rows.
    """
    active = (
        distinct_snapshots(snapshots, deduplicated)
        .filter(~F.col("is_churned") & F.col("months_since_start").between(0, max_offset))
        .groupBy("cohort_date_key", "months_since_start", "customer_key")
        .agg(F.lit(1).alias("one"))
        .groupBy("cohort_date_key", "months_since_start")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    size = F.max(F.when(F.col("months_since_start") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_date_key")
    )
    return (
        active.withColumn("cohort_total", size)
        .filter(F.col("cohort_total").isNotNull())
        .select(
            F.date_format(date_from_key("cohort_date_key"), "yyyy-MM").alias("cohort_label"),
            "months_since_start",
            "active_customers",
            "cohort_total",
            pct("active_customers", "cohort_total", 1).cast(dec(18, 1)).alias("retention_pct"),
        )
    )


def mrr_summary(snapshots: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One-row headline at the latest month: active customers, MRR, ARR, engagement, tenure."""
    # A single distinct aggregate is planned as a partial aggregation by
    # customer followed by a global one, so it needs no extra join.
    totals = latest_active(snapshots, deduplicated).agg(
        F.count_distinct("customer_key").alias("active_customers"),
        F.sum("mrr").alias("mrr"),
        ratio(F.sum("feature_usage_score"), F.count("feature_usage_score"), 1).alias("eng"),
        ratio(F.sum("months_since_start"), F.count("months_since_start"), 1).alias("ten"),
    )
    return totals.select(
        "active_customers",
        F.round("mrr", 2).cast(dec(22, 2)).alias("total_mrr"),
        F.round(F.col("mrr") * 12, 2).cast(dec(22, 2)).alias("total_arr"),
        F.col("eng").cast("double").alias("avg_engagement"),
        F.col("ten").cast("double").alias("avg_tenure_months"),
    )


def churn_by_reason(subs: DataFrame) -> DataFrame:
    """Churned subscriptions and MRR lost per reason, with each reason's share of all churn.

    The NULL group is labelled Unknown after grouping, so it and a stored
    ``Unknown`` are two rows with one label.
    """
    per = (
        subs.filter(F.col("is_churned"))
        .groupBy("churn_reason")
        .agg(F.count(F.lit(1)).alias("churned_count"), F.sum("mrr").alias("mrr_lost"))
    )
    total = F.sum("churned_count").over(Window.partitionBy())
    return per.select(
        F.coalesce("churn_reason", F.lit("Unknown")).alias("churn_reason"),
        "churned_count",
        F.round("mrr_lost", 2).cast(dec(22, 2)).alias("mrr_lost"),
        pct("churned_count", total, 2).cast(dec(18, 2)).alias("pct_of_total"),
    )


def risk_level_col() -> "F.Column":
    u = F.col("feature_usage_score")
    return first_match(
        [
            ((u < 20) & (F.col("support_tickets") > 3), "Critical"),
            ((u < 40) & (F.col("logins_last_30d") < 5), "High"),
            (u < 60, "Medium"),
        ],
        "Low",
    )


def at_risk_customers(
    snapshots: DataFrame, plans: DataFrame, segments: DataFrame, n: int = 20, deduplicated: bool = False
) -> DataFrame:
    """The ``n`` active customers with the lowest feature usage at the latest month (a distributed top-k)."""
    top = (
        latest_active(snapshots, deduplicated)
        .orderBy(F.col("feature_usage_score").asc_nulls_last(), F.col("mrr").desc(), F.col("customer_key").asc())
        .limit(n)
    )
    return (
        top.join(plans.select("plan_key", "plan_name"), "plan_key", "left")
        .join(segments.select("segment_key", "segment_name"), "segment_key", "left")
        .select(
            "customer_key",
            "plan_name",
            "segment_name",
            F.round("mrr", 2).cast(dec(12, 2)).alias("mrr"),
            F.round("feature_usage_score", 1).cast(dec(6, 1)).alias("usage_score"),
            "logins_last_30d",
            "support_tickets",
            risk_level_col().alias("risk_level"),
        )
    )


def mrr_by_segment(snapshots: DataFrame, segments: DataFrame, plans: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Active customers and MRR by segment name (not key) and tier at the latest month."""
    rows = (
        latest_active(snapshots, deduplicated)
        .join(segments.select("segment_key", "segment_name"), "segment_key")
        .join(plans.select("plan_key", "tier"), "plan_key")
    )
    per_customer = rows.groupBy("segment_name", "tier", "customer_key").agg(F.sum("mrr").alias("mrr"))
    return per_customer.groupBy("segment_name", "tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.round(F.sum("mrr"), 2).cast(dec(22, 2)).alias("total_mrr"),
    )


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def monthly_churn_rate_job(spark, root):
    return monthly_churn_rate(load_table(spark, root, "saas_snapshots"), load_table(spark, root, "saas_plans"))


def cohort_retention_job(spark, root):
    return cohort_retention(load_table(spark, root, "saas_snapshots"))


def mrr_summary_job(spark, root):
    return mrr_summary(load_table(spark, root, "saas_snapshots"))


def churn_by_reason_job(spark, root):
    return churn_by_reason(load_table(spark, root, "saas_subscriptions"))


def at_risk_customers_job(spark, root):
    return at_risk_customers(
        load_table(spark, root, "saas_snapshots"),
        load_table(spark, root, "saas_plans"),
        load_table(spark, root, "saas_segments"),
    )


def mrr_by_segment_job(spark, root):
    return mrr_by_segment(
        load_table(spark, root, "saas_snapshots"),
        load_table(spark, root, "saas_segments"),
        load_table(spark, root, "saas_plans"),
    )


def subscription_lifecycle_job(spark, root):
    return subscription_lifecycle(load_table(spark, root, "saas_subscriptions"))


def monthly_snapshot_expand_job(spark, root):
    return expand_monthly_snapshots(load_table(spark, root, "saas_subscriptions"))


def mrr_trend(snapshots: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Active customers, MRR and ARR per snapshot month (non-churned rows only)."""
    active = distinct_snapshots(snapshots, deduplicated).filter(~F.col("is_churned"))
    per_customer = active.groupBy("snapshot_date_key", "customer_key").agg(F.sum("mrr").alias("mrr"))
    month = date_from_key("snapshot_date_key")
    return (
        per_customer.groupBy("snapshot_date_key")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("mrr").alias("mrr"))
        .select(
            F.date_format(month, "yyyy-MM").alias("year_month"),
            "active_customers",
            F.round("mrr", 2).cast(dec(22, 2)).alias("total_mrr"),
            F.round(F.col("mrr") * 12, 2).cast(dec(22, 2)).alias("total_arr"),
        )
    )


def mrr_trend_job(spark, root):
    return mrr_trend(load_table(spark, root, "saas_snapshots"))


def mrr_movements(subs: DataFrame) -> DataFrame:
    """Opening, new, returning, churned and closing MRR per calendar month, quiet months included.

    A customer's earliest subscription brings new MRR and each later one
    returning MRR.  Churned subscriptions without a churn date are left out.
    First subscriptions come from an aggregation per customer, so customers
    with many subscriptions need no window or join.
    """
    counted = subs.filter(~F.col("is_churned") | F.col("churn_date_key").isNotNull())
    zero = F.lit(0).cast(dec(12, 2))

    def moves(rows: DataFrame, key: str, new: "F.Column", added: "F.Column", churned: "F.Column") -> DataFrame:
        return rows.select(F.trunc(date_from_key(key), "month").alias("month"), new.alias("new"), added.alias("added"), churned.alias("churned"))

    firsts = counted.groupBy("customer_key").agg(F.min(F.struct("start_date_key", "subscription_key", "mrr")).alias("first")).select("first.*")
    per_month = (
        moves(firsts, "start_date_key", F.col("mrr"), zero, zero)
        .unionByName(moves(counted, "start_date_key", zero, F.col("mrr"), zero))
        .unionByName(moves(counted.filter("is_churned"), "churn_date_key", zero, zero, F.col("mrr")))
        .groupBy("month")
        .agg(*(F.sum(c).alias(c) for c in ("new", "added", "churned")))
    )
    # From here on there is one row per calendar month.
    following = F.lead("month").over(Window.orderBy("month"))
    quiet = F.sequence(F.add_months("month", 1), F.add_months("following", -1), F.expr("interval 1 month"))
    gaps = per_month.withColumn("following", following).filter(F.col("following") > F.add_months("month", 1))
    months = per_month.unionByName(gaps.select(F.explode(quiet).alias("month"), *(zero.alias(c) for c in ("new", "added", "churned"))))
    closing = F.sum(F.col("added") - F.col("churned")).over(Window.orderBy("month"))
    money = dec(24, 2)
    return (
        months.withColumn("closing", closing)
        .withColumn("opening", F.col("closing") - F.col("added") + F.col("churned"))
        .select(
            year_month(F.year("month"), F.month("month")).alias("year_month"),
            F.col("opening").cast(money).alias("opening_mrr"),
            F.col("new").cast(money).alias("new_mrr"),
            (F.col("added") - F.col("new")).cast(money).alias("returning_mrr"),
            F.col("churned").cast(money).alias("churned_mrr"),
            F.col("closing").cast(money).alias("closing_mrr"),
            pct("churned", "opening", 2).cast(money).alias("churned_pct"),
        )
    )


def mrr_movements_job(spark, root):
    return mrr_movements(load_table(spark, root, "saas_subscriptions"))


# Why a customer's recurring revenue differs between the two sources; the first that fits.
MRR_CAUSES = ("agrees", "no snapshot", "reported as churned", "not billed", "amount differs")


def mrr_reconciliation(subs: DataFrame, snapshots: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per month and cause: recurring revenue billed by subscriptions against that reported by snapshots.

    Both sources are summed per customer and month and compared there.  A
    subscription counts from the month it starts up to the one before it
    churns, within the months that have snapshots.
    """
    snaps = distinct_snapshots(snapshots, deduplicated)
    reported = snaps.groupBy("customer_key", F.trunc(date_from_key("snapshot_date_key"), "month").alias("month")).agg(
        F.coalesce(sum_if(~F.col("is_churned"), "mrr"), F.lit(0)).alias("reported"), F.lit(True).alias("seen")
    )
    first, last = (F.trunc(date_from_key(F.lit(key)), "month") for key in snapshots.agg(F.min("snapshot_date_key"), F.max("snapshot_date_key")).first())
    start, churn = (F.trunc(date_from_key(c), "month") for c in ("start_date_key", "churn_date_key"))
    counted = subs.filter(~F.col("is_churned") | F.col("churn_date_key").isNotNull())
    since, until = F.greatest(start, first), F.least(F.when(F.col("is_churned"), F.add_months(churn, -1)), last)
    billed = (
        counted.select("customer_key", "mrr", since.alias("since"), until.alias("until"))
        .filter("since <= until")
        .select("customer_key", "mrr", F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("month"))
        .groupBy("customer_key", "month")
        .agg(F.sum("mrr").alias("billed"))
    )
    both = billed.join(reported, ["customer_key", "month"], "full").na.fill(0, ["billed", "reported"])
    conditions = (F.col("billed") == F.col("reported"), F.col("seen").isNull(), F.col("reported") == 0, F.col("billed") == 0)
    money = dec(24, 2)
    return (
        both.filter("billed <> 0 or reported <> 0")
        .groupBy("month", first_match(zip(conditions, MRR_CAUSES), MRR_CAUSES[-1]).alias("cause"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("billed").cast(money).alias("billed_mrr"), F.sum("reported").cast(money).alias("reported_mrr"))
        .select(
            F.date_format("month", "yyyy-MM").alias("year_month"),
            "cause",
            "customers",
            "billed_mrr",
            "reported_mrr",
            (F.col("reported_mrr") - F.col("billed_mrr")).cast(money).alias("difference"),
        )
    )


def mrr_reconciliation_job(spark, root):
    return mrr_reconciliation(load_table(spark, root, "saas_subscriptions"), load_table(spark, root, "saas_snapshots"))
