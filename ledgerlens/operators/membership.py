"""Membership churn: a gym's member sheet turned into churn, retention and risk reports.

The sheet arrives as exported from a workbook: text flags such as ``Yes``
in any case or with stray spaces, padded names, repeated rows and rows
without a member id.  :func:`members` is the one place that settles those
rules; every report starts from it.

Scale notes: members are one row each, so every report is a single
grouped aggregation (partial aggregation before the shuffle) over the
de-duplicated sheet.  Day-level running totals (``member_churn_trend``)
and month spines run over the aggregated days or months, never over
member rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expr import (
    count_if,
    first_match,
    pct_double,
    round_double,
    sum_if,
)
from ledgerlens.session import materialize
from ledgerlens.sources.tables import load_table

# The sheet's export date: tenure and "still active" are measured to this day.
AS_OF = _dt.date(2025, 4, 30)

# Risk points per rule (a NULL input earns no points) and the tier thresholds.
RISK_POINTS = {"last_visit_over_30": 2, "satisfaction_le_2": 3, "nps_below_0": 2, "failures_over_1": 2, "visits_le_2": 1}
HIGH_RISK_MIN, MEDIUM_RISK_MIN = 6, 3

# Tenure buckets: (label, inclusive upper bound in months); the last has no bound.
TENURE_BUCKETS = (("0-3 months", 3), ("4-6 months", 6), ("7-12 months", 12), ("13-24 months", 24), ("24+ months", None))

# Visit bands over average monthly visits; NULL falls into the last band.
VISIT_BANDS = (("0 visits", 0, 0), ("1-4 visits", 1, 4), ("5-8 visits", 5, 8), ("9-12 visits", 9, 12), ("13+ visits", None, None))

# Tenure milestones (months) for milestone retention.
MILESTONES = (0, 3, 6, 12, 18, 24)


def yes(c: str) -> "F.Column":
    """A Yes/No text flag as a boolean: trimmed text equal to ``yes`` in any case."""
    return F.coalesce(F.lower(F.trim(F.col(c))) == "yes", F.lit(False))


def members(sheet: DataFrame) -> DataFrame:
    """Distinct sheet rows with a non-blank member id, plus a boolean ``churned``.

    A table from :func:`conform_members` has settled these rules and is taken as it is.
    """
    if dict(sheet.dtypes)["is_churned"] == "boolean":
        return sheet.withColumn("churned", F.col("is_churned"))
    return (
        sheet.filter(F.col("member_id").isNotNull() & (F.length(F.trim(F.col("member_id"))) > 0))
        .distinct()
        .withColumn("churned", yes("is_churned"))
    )


def tenure_bucket(c: str = "tenure_months") -> "F.Column":
    t = F.col(c)
    out = None
    for label, upper in TENURE_BUCKETS:
        if upper is None:
            return out.otherwise(F.lit(label))
        out = F.when(t <= upper, F.lit(label)) if out is None else out.when(t <= upper, F.lit(label))
    return out


def conform_members(sheet: DataFrame) -> DataFrame:
    """The typed, enriched member table the membership reports read.

    Drops rows with a blank id and exact repeats, trims id and name, turns
    the Yes/No flags into booleans and adds status, tenure bucket, revenue
    (fee x tenure) and the signup year, month and ``YYYY-MM``.  Columns not
    named here pass through unchanged.
    """
    m = members(sheet).drop("churned")
    sd = F.col("signup_date")
    return m.withColumns(
        {
            "member_id": F.trim("member_id"),
            "full_name": F.trim("full_name"),
            "is_churned": yes("is_churned"),
            "status": F.when(yes("is_churned"), F.lit("Churned")).otherwise(F.lit("Active")),
            "has_personal_trainer": yes("has_personal_trainer"),
            "tenure_bucket": tenure_bucket(),
            "revenue": F.col("monthly_fee") * F.col("tenure_months"),
            "signup_year": F.year(sd),
            "signup_month": F.month(sd),
            "signup_year_month": F.date_format(sd, "yyyy-MM"),
        }
    )


CONFORMED_COLUMNS = (
    "member_id", "full_name", "membership_plan", "home_location", "state", "signup_date", "churn_date",
    "is_churned", "status", "has_personal_trainer", "monthly_fee", "tenure_months", "tenure_bucket",
    "revenue", "signup_year", "signup_month", "signup_year_month",
)


def risk_score_col() -> "F.Column":
    """Fixed risk points; a NULL input earns no points for its rule."""
    rules = [
        (F.col("last_visit_days_ago") > 30, RISK_POINTS["last_visit_over_30"]),
        (F.col("satisfaction_score") <= 2, RISK_POINTS["satisfaction_le_2"]),
        (F.col("nps_score") < 0, RISK_POINTS["nps_below_0"]),
        (F.col("payment_failures") > 1, RISK_POINTS["failures_over_1"]),
        (F.col("avg_monthly_visits") <= 2, RISK_POINTS["visits_le_2"]),
    ]
    total = None
    for cond, pts in rules:
        term = F.when(cond, F.lit(pts)).otherwise(F.lit(0))
        total = term if total is None else total + term
    return total.cast("int")


def risk_tier_col(score: str = "risk_score") -> "F.Column":
    s = F.col(score)
    return first_match([(s >= HIGH_RISK_MIN, "High Risk"), (s >= MEDIUM_RISK_MIN, "Medium Risk")], "Low Risk")


def member_risk_score(sheet: DataFrame) -> DataFrame:
    """Every member's risk points and tier."""
    return (
        members(sheet)
        .withColumn("risk_score", risk_score_col())
        .select(F.trim("member_id").alias("member_id"), "risk_score", risk_tier_col().alias("risk_tier"))
    )


def _active() -> "F.Column":
    return ~F.col("churned")


def _mrr() -> "F.Column":
    """Sum of the fee over active members, 0 when none."""
    return F.coalesce(sum_if(_active(), "monthly_fee"), F.lit(0.0))


# ---------------------------------------------------------------------------
# Headline and breakdown queries
# ---------------------------------------------------------------------------


def member_churn_kpis(sheet: DataFrame) -> DataFrame:
    """One-row membership headline."""
    return members(sheet).agg(
        F.count(F.lit(1)).alias("total_members"),
        count_if(_active()).alias("active_members"),
        count_if(F.col("churned")).alias("churned_members"),
        pct_double(count_if(F.col("churned")), F.count(F.lit(1)), 1).alias("churn_rate_pct"),
        _mrr().alias("mrr"),
        round_double(F.avg("tenure_months"), 1).alias("avg_tenure"),
        round_double(F.avg("satisfaction_score"), 2).alias("avg_satisfaction"),
        round_double(F.avg("nps_score"), 1).alias("avg_nps"),
    )


def member_churn_trend(sheet: DataFrame, grain: str = "day") -> DataFrame:
    """Per churn day: members churned that day and their share of everyone signed up by then.

    Daily signup and churn counts are unioned and a running total of signups
    over the ordered days gives the denominator, replacing a correlated count.
    The window runs over distinct days, not members.  ``grain='month'``
    reports per churn month instead (churned in the month over signups to its end).
    """
    m = members(sheet)
    if grain == "month":
        sign_day = F.last_day("signup_date")
        churn_day = F.last_day("churn_date")
    else:
        sign_day = F.col("signup_date")
        churn_day = F.col("churn_date")
    signups = m.groupBy(sign_day.alias("day")).agg(F.count(F.lit(1)).alias("signups"), F.lit(0).cast("bigint").alias("churns"))
    churns = (
        m.filter(F.col("churned") & F.col("churn_date").isNotNull())
        .groupBy(churn_day.alias("day"))
        .agg(F.lit(0).cast("bigint").alias("signups"), F.count(F.lit(1)).alias("churns"))
    )
    days = signups.unionByName(churns).groupBy("day").agg(F.sum("signups").alias("signups"), F.sum("churns").alias("churns"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.withColumn("signed_up", F.sum("signups").over(running))
        .filter(F.col("churns") > 0)
        .select(
            F.col("day").alias("churn_date"),
            F.date_format("day", "yyyy-MM").alias("period"),
            F.year("day").alias("year"),
            F.month("day").alias("month_num"),
            F.date_format("day", "MMMM").alias("month_name"),
            F.col("churns").cast("bigint").alias("churned_count"),
            pct_double("churns", "signed_up", 2).alias("churn_rate_pct"),
        )
    )


def churn_by_plan(sheet: DataFrame) -> DataFrame:
    """Members, churn, MRR, tenure and satisfaction per plan and service type."""
    return members(sheet).groupBy("membership_plan", "service_type").agg(
        F.count(F.lit(1)).alias("total"),
        count_if(F.col("churned")).alias("churned"),
        count_if(_active()).alias("active"),
        pct_double(count_if(F.col("churned")), F.count(F.lit(1)), 1).alias("churn_rate_pct"),
        _mrr().alias("mrr"),
        round_double(F.avg("tenure_months"), 1).alias("avg_tenure"),
        round_double(F.avg("satisfaction_score"), 2).alias("avg_satisfaction"),
    )


def churn_by_location(sheet: DataFrame) -> DataFrame:
    """Members, churn rate, visits, satisfaction and MRR per club."""
    return members(sheet).groupBy("home_location", "state").agg(
        F.count(F.lit(1)).alias("total"),
        count_if(F.col("churned")).alias("churned"),
        pct_double(count_if(F.col("churned")), F.count(F.lit(1)), 1).alias("churn_rate_pct"),
        round_double(F.avg("avg_monthly_visits"), 1).alias("avg_visits"),
        round_double(F.avg("satisfaction_score"), 2).alias("avg_satisfaction"),
        _mrr().alias("mrr"),
    )


def member_churn_reasons(sheet: DataFrame) -> DataFrame:
    """Churned members per stated reason; the share's denominator includes unstated reasons."""
    per_reason = (
        members(sheet)
        .filter(F.col("churned"))
        .groupBy("churn_reason")
        .agg(
            F.count(F.lit(1)).alias("churned_count"),
            F.avg("tenure_months").alias("t"),
            F.avg("satisfaction_score").alias("s"),
            F.avg("monthly_fee").alias("f"),
            F.sum("monthly_fee").alias("revenue_lost"),
        )
    )
    # A window total over the few reason rows: every churned member, stated reason or not.
    all_churned = F.sum("churned_count").over(Window.partitionBy())
    return (
        per_reason.withColumn("all_churned", all_churned)
        .filter(F.col("churn_reason").isNotNull())
        .select(
            "churn_reason",
            "churned_count",
            pct_double("churned_count", "all_churned", 1).alias("pct_of_churned"),
            round_double("t", 1).alias("avg_tenure"),
            round_double("s", 2).alias("avg_satisfaction"),
            round_double("f", 2).alias("avg_fee"),
            "revenue_lost",
        )
    )


def visit_band_col(c: str = "avg_monthly_visits") -> "F.Column":
    v = F.col(c)
    out = None
    for label, lo, hi in VISIT_BANDS:
        if lo is None:
            return out.otherwise(F.lit(label))
        cond = v.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def churn_by_visit_band(sheet: DataFrame) -> DataFrame:
    """Churn rate and satisfaction per band of average monthly visits."""
    return (
        members(sheet)
        .groupBy(visit_band_col().alias("visit_band"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            count_if(F.col("churned")).alias("churned"),
            pct_double(count_if(F.col("churned")), F.count(F.lit(1)), 1).alias("churn_rate_pct"),
            round_double(F.avg("satisfaction_score"), 2).alias("avg_satisfaction"),
        )
    )


WATCHLIST_COLUMNS = (
    "member_id", "full_name", "home_location", "membership_plan", "monthly_fee", "tenure_months",
    "avg_monthly_visits", "last_visit_days_ago", "satisfaction_score", "nps_score", "payment_failures", "risk_score",
)


def member_watchlist(sheet: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` highest-risk active members who trip a serious rule (low visits alone do not).

    A distributed top-k (``TakeOrderedAndProject``): each task keeps its own
    best ``n`` rows and only those reach the final merge.
    """
    serious = (
        (F.col("last_visit_days_ago") > 30)
        | (F.col("satisfaction_score") <= 2)
        | (F.col("nps_score") < 0)
        | (F.col("payment_failures") > 1)
    )
    return (
        members(sheet)
        .filter(_active() & F.coalesce(serious, F.lit(False)))
        .withColumn("risk_score", risk_score_col())
        .withColumns({"member_id": F.trim("member_id"), "full_name": F.trim("full_name")})
        .orderBy(F.col("risk_score").desc(), F.col("monthly_fee").desc_nulls_last(), F.col("member_id").asc())
        .limit(n)
        .select(*WATCHLIST_COLUMNS)
    )


def churn_revenue_impact(sheet: DataFrame) -> DataFrame:
    """Per churn month: members churned, monthly and lifetime revenue lost, mean tenure."""
    return (
        members(sheet)
        .filter(F.col("churned") & F.col("churn_date").isNotNull())
        .groupBy(F.year("churn_date").alias("year"), F.month("churn_date").alias("month_num"))
        .agg(
            F.count(F.lit(1)).alias("members_churned"),
            F.sum("monthly_fee").alias("mrr_lost"),
            F.sum("total_revenue").alias("ltv_lost"),
            round_double(F.avg("tenure_months"), 1).alias("avg_tenure"),
        )
        .select(
            "year",
            "month_num",
            F.date_format(F.make_date("year", "month_num", F.lit(1)), "MMMM").alias("month_name"),
            "members_churned",
            "mrr_lost",
            "ltv_lost",
            "avg_tenure",
        )
    )


def milestone_retention(sheet: DataFrame, milestones=MILESTONES) -> DataFrame:
    """Per signup month and tenure milestone: members counted as retained.

    Retained means active, or tenure at least the milestone; an active member
    counts as retained even at a milestone not yet reached.  The fixed
    milestone list is attached by ``explode`` (no join).
    """
    ms = F.array(*[F.lit(int(x)) for x in milestones])
    # Members are first counted per cohort, status and tenure (a small table),
    # and only those counts are expanded to the milestones.
    per_tenure = (
        members(sheet)
        .groupBy(F.date_format("signup_date", "yyyy-MM").alias("cohort"), "churned", "tenure_months")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    retained = _active() | (F.col("tenure_months") >= F.col("milestone"))
    return (
        per_tenure.withColumn("milestone", F.explode(ms))
        .groupBy("cohort", "milestone")
        .agg(
            F.sum("n").alias("members"),
            F.coalesce(F.sum(F.when(retained, F.col("n"))), F.lit(0)).alias("retained"),
        )
        .select(
            "cohort",
            F.concat(F.lit("Month "), F.col("milestone").cast("string")).alias("milestone_band"),
            "members",
            "retained",
            pct_double("retained", "members", 1).alias("retention_pct"),
        )
    )


def churn_by_demographic(sheet: DataFrame) -> DataFrame:
    """Members, churn rate, visits and NPS per age group and gender (NULL is its own group)."""
    return members(sheet).groupBy("age_group", "gender").agg(
        F.count(F.lit(1)).alias("total"),
        count_if(F.col("churned")).alias("churned"),
        pct_double(count_if(F.col("churned")), F.count(F.lit(1)), 1).alias("churn_rate_pct"),
        round_double(F.avg("avg_monthly_visits"), 1).alias("avg_visits"),
        round_double(F.avg("nps_score"), 1).alias("avg_nps"),
    )


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def _sheet(spark, root):
    return load_table(spark, root, "member_sheet")


def member_sheet_conform_job(spark, root):
    """Write the conformed member table and return it read back."""
    return materialize(conform_members(_sheet(spark, root)).select(*CONFORMED_COLUMNS), "members")


def member_risk_score_job(spark, root):
    return member_risk_score(_sheet(spark, root))


def member_churn_kpis_job(spark, root):
    return member_churn_kpis(_sheet(spark, root))


def member_churn_trend_job(spark, root):
    return member_churn_trend(_sheet(spark, root))


def churn_by_plan_job(spark, root):
    return churn_by_plan(_sheet(spark, root))


def churn_by_location_job(spark, root):
    return churn_by_location(_sheet(spark, root))


def member_churn_reasons_job(spark, root):
    return member_churn_reasons(_sheet(spark, root))


def churn_by_visit_band_job(spark, root):
    return churn_by_visit_band(_sheet(spark, root))


def member_watchlist_job(spark, root):
    return member_watchlist(_sheet(spark, root))


def churn_revenue_impact_job(spark, root):
    return churn_revenue_impact(_sheet(spark, root))


def milestone_retention_job(spark, root):
    return milestone_retention(_sheet(spark, root))


def churn_by_demographic_job(spark, root):
    return churn_by_demographic(_sheet(spark, root))


def member_churn_trend_monthly_job(spark, root):
    """The churn trend at a true month grain: churned in the month over members signed up by its end."""
    return member_churn_trend(_sheet(spark, root), grain="month")


def member_survival_curve(sheet: DataFrame) -> DataFrame:
    """Share of members still there after each month of membership, per plan, with active members counted as far as known.

    The product-limit estimate: of those known to have reached a month, the
    share that left in it.  An active member counts up to today's tenure and
    then drops out without having left.  Members are reduced to one row per
    plan and month before the running totals.
    """
    month = F.greatest("tenure_months", F.lit(0)).alias("month")
    reached = members(sheet).groupBy("membership_plan", month).agg(F.count("*").alias("members"), F.count(F.when(F.col("churned"), 1)).alias("left_count"))
    last = reached.groupBy("membership_plan").agg(F.max("month").alias("last"))
    months = last.select("membership_plan", F.explode(F.sequence(F.lit(0), "last")).alias("month"))
    filled = months.join(reached, ["membership_plan", "month"], "left").na.fill(0, ["members", "left_count"])
    in_order = Window.partitionBy("membership_plan").orderBy("month")
    later = Window.partitionBy("membership_plan").orderBy(F.desc("month"))
    curve = filled.withColumn("at_risk", F.sum("members").over(later))
    stayed = F.product(1 - F.col("left_count") / F.col("at_risk")).over(in_order)
    return curve.select("membership_plan", "month", "at_risk", "left_count", stayed.alias("still_member"))


def member_survival_curve_job(spark, root):
    return member_survival_curve(_sheet(spark, root))


def churn_by_tenure_bucket(sheet: DataFrame) -> DataFrame:
    """Members, churn rate, fee and satisfaction per tenure bucket (0-3, 4-6, 7-12, 13-24, 24+ months)."""
    return (
        members(sheet)
        .groupBy(tenure_bucket().alias("tenure_bucket"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            count_if(F.col("churned")).alias("churned"),
            pct_double(count_if(F.col("churned")), F.count(F.lit(1)), 1).alias("churn_rate_pct"),
            round_double(F.avg("monthly_fee"), 2).alias("avg_fee"),
            round_double(F.avg("satisfaction_score"), 2).alias("avg_satisfaction"),
        )
    )


def churn_by_tenure_bucket_job(spark, root):
    return churn_by_tenure_bucket(_sheet(spark, root))
