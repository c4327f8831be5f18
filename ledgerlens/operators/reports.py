"""Dashboard re-aggregations: pivots, recent-period views and status flags.

Each function takes the DataFrame of a base report and reshapes it for a
chart or a KPI tile.  Inputs are already aggregated (months x tiers,
cohorts x offsets, periods x departments), so these steps are small; they
still run as Spark plans and never collect to the driver.  Pivots use
conditional aggregation over a fixed value list, so no extra job is run to
discover the pivot values.

"Last n periods" views read their base report once: either the base
is pivoted to one row per period and cut with a top-k, or the periods are
ranked with a window over the (bounded) aggregated rows.  Referencing the
base twice (once for the periods, once for the rows) would compute the
underlying fact scan twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions.expr import pct_double, sum_if

# Plan tiers in column order for tier pivots.
TIERS = ("Basic", "Mid", "Premium")


def pivot_values(df: DataFrame, key, column: str, value: str, values, names=None, fill=None) -> DataFrame:
    """One row per ``key`` and one column per listed value of ``column`` (conditional aggregation)."""
    names = names or [str(v).lower() for v in values]
    cols = []
    for v, name in zip(values, names):
        c = F.max(F.when(F.col(column) == v, F.col(value)))
        if fill is not None:
            c = F.coalesce(c, F.lit(fill).cast(df.schema[value].dataType))
        cols.append(c.alias(name))
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*cols)


def churn_rate_pivot(monthly_churn: DataFrame, tiers=TIERS) -> DataFrame:
    """Churn rate by month with one column per tier; a tier absent that month stays NULL."""
    return pivot_values(monthly_churn, "year_month", "tier", "churn_rate_pct", tiers)


def mrr_segment_pivot(mrr_segments: DataFrame, tiers=TIERS) -> DataFrame:
    """Latest active MRR by segment with one column per tier; gaps are 0."""
    return pivot_values(mrr_segments, "segment_name", "tier", "total_mrr", tiers, fill=0)


def average_retention_curve(retention: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded retention percent across cohorts, per month offset."""
    return retention.groupBy("months_since_start").agg(
        F.avg(F.col("retention_pct").cast("double")).alias("avg_retention_pct")
    )


def cohort_heatmap(retention: DataFrame, n: int = 12, max_offset: int = 12) -> DataFrame:
    """Retention of the ``n`` latest cohorts across offsets 0..``max_offset``, one column per offset."""
    grid = pivot_values(
        retention,
        "cohort_label",
        "months_since_start",
        "retention_pct",
        list(range(max_offset + 1)),
        names=[f"m{k}" for k in range(max_offset + 1)],
    )
    return grid.orderBy(F.col("cohort_label").desc()).limit(n)


def recent_revenue_vs_budget(revenue_trend: DataFrame, n: int = 8) -> DataFrame:
    """Actual and budget revenue side by side for the last ``n`` periods that have actuals."""
    zero = F.lit(0).cast(revenue_trend.schema["revenue"].dataType)
    side_by_side = revenue_trend.groupBy("fiscal_period").agg(
        F.coalesce(F.max(F.when(F.col("scenario") == "Actual", F.col("revenue"))), zero).alias("actual"),
        F.coalesce(F.max(F.when(F.col("scenario") == "Budget", F.col("revenue"))), zero).alias("budget"),
        F.max(F.col("scenario") == "Actual").alias("_has_actual"),
    )
    return (
        side_by_side.filter(F.col("_has_actual"))
        .orderBy(F.col("fiscal_period").desc())
        .limit(n)
        .select("fiscal_period", "actual", "budget")
    )


def recent_opex_by_department(opex: DataFrame, n: int = 4) -> DataFrame:
    """Actual and budget OpEx per department over the last ``n`` periods of either scenario.

    Every department is kept, with 0 when it has nothing in those periods.
    """
    # A rank over the aggregated period rows (periods x departments x scenarios).
    rank = F.dense_rank().over(Window.orderBy(F.col("fiscal_period").desc()))
    flagged = opex.withColumn("recent", rank <= n)
    zero = F.lit(0).cast(DecimalType(28, 2))
    recent = F.col("recent")
    return flagged.groupBy("department").agg(
        F.coalesce(sum_if(recent & (F.col("scenario") == "Actual"), "amount"), zero).cast(DecimalType(28, 2)).alias("actual"),
        F.coalesce(sum_if(recent & (F.col("scenario") == "Budget"), "amount"), zero).cast(DecimalType(28, 2)).alias("budget"),
    )


def latest_pl_flags(pl_summary: DataFrame, legacy_flag: bool = False) -> DataFrame:
    """Ledger P&L lines of the latest period, flagged Favorable when the signed variance is at least 0.

    ``legacy_flag=True`` restores the older badge that called cost lines
    favourable when their variance was at most 0.
    """
    latest = F.max("fiscal_period").over(Window.partitionBy())
    rows = pl_summary.withColumn("_latest", latest).filter(F.col("fiscal_period") == F.col("_latest"))
    good = F.col("variance") >= 0
    if legacy_flag:
        good = F.when(F.col("is_debit_normal"), F.col("variance") <= 0).otherwise(F.col("variance") >= 0)
    return rows.select(
        "pl_line",
        "display_order",
        "fiscal_period",
        "actual_signed",
        "budget_signed",
        "variance",
        F.when(good, F.lit("Favorable")).otherwise(F.lit("Unfavorable")).alias("flag"),
    )


def otif_band(pct: "F.Column", green: float = 90.0, orange: float = 80.0) -> "F.Column":
    """Traffic-light band of an OTIF percent: green at or above ``green``, orange at or above ``orange``."""
    return F.when(pct >= green, F.lit("green")).when(pct >= orange, F.lit("orange")).otherwise(F.lit("red"))


def supplier_otif_scorecard(otif: DataFrame, green: float = 90.0, orange: float = 80.0) -> DataFrame:
    """OTIF percent per supplier over all its categories, banded green, orange or red."""
    per = otif.groupBy("supplier_name").agg(
        pct_double(F.sum("otif_count"), F.sum("total_orders"), 1).alias("otif_pct")
    )
    return per.withColumn("band", otif_band(F.col("otif_pct"), green, orange))


def otif_detail_bands(otif: DataFrame, green: float = 90.0, orange: float = 80.0) -> DataFrame:
    """The supplier x category OTIF rows with the same traffic-light band as the scorecard."""
    return otif.withColumn("band", otif_band(F.col("otif_rate_pct"), green, orange))


def recent_category_revenue(category_revenue: DataFrame, n: int = 12) -> DataFrame:
    """Revenue for the last ``n`` order months across every category, 0 where a month has none.

    The months are ranked with a window over the aggregated (category,
    month) rows, and each category's row set is folded into a slot -> revenue
    map; every category is then expanded over the ``n`` month slots.  The
    base report is read once and no Cartesian join is built.
    """
    ranked = category_revenue.withColumn("slot", F.dense_rank().over(Window.orderBy(F.col("year_month").desc())))
    months = F.collect_set(F.when(F.col("slot") <= n, F.struct("slot", "year_month"))).over(Window.partitionBy())
    per_category = ranked.withColumn("months", months).groupBy("category").agg(
        F.first("months").alias("months"),
        F.map_from_entries(F.collect_list(F.when(F.col("slot") <= n, F.struct("slot", "revenue")))).alias("by_slot"),
    )
    zero = F.lit(0).cast(DecimalType(28, 2))
    return per_category.select("category", "by_slot", F.explode("months").alias("m")).select(
        F.col("m.year_month").alias("year_month"),
        "category",
        F.coalesce(F.element_at("by_slot", F.col("m.slot")), zero).cast(DecimalType(28, 2)).alias("revenue"),
    )


def kpi_status(monthly_churn: DataFrame, gl_kpis: DataFrame, supply_kpis: DataFrame,
               churn_red_above: float = 15.0, gp_green_above: float = 40.0, ebitda_green_above: float = 15.0,
               otif_green_above: float = 90.0, returns_green_below: float = 2.0) -> DataFrame:
    """Traffic-light status of the headline churn, margin and supply KPIs, each judged by its own value.

    The churn KPI is the last monthly churn row ordered by year, month and
    tier (the alphabetically last tier of the last month), named in
    ``kpi_detail``.  There are always five rows: a source without rows gives a
    NULL value, and a NULL value takes the status that is not green.
    """
    # An aggregate without keys returns one row even for an empty source.
    newest = F.max_by(F.struct("tier", "churn_rate_pct"), F.struct("year", "month_num", "tier"))
    churn = monthly_churn.agg(newest.alias("last")).select("last.*")
    margins = gl_kpis.agg(*(F.max(c).alias(c) for c in ("fiscal_period", "gp_margin_pct", "ebitda_margin_pct")))
    supply = supply_kpis.agg(*(F.max(c).alias(c) for c in ("otif_rate_pct", "return_rate_pct")))

    def judged(source: DataFrame, kpi: str, detail: "F.Column", value: str, is_green: "F.Column", otherwise: str) -> DataFrame:
        status = F.when(is_green, "green").otherwise(otherwise)
        return source.select(F.lit(kpi).alias("kpi"), detail.alias("kpi_detail"), F.col(value).cast("double").alias("value"), status.alias("status"))

    period, all_time = F.col("fiscal_period"), F.lit("all time")
    rows = [
        judged(churn, "latest_churn_rate", F.col("tier"), "churn_rate_pct", F.col("churn_rate_pct") <= churn_red_above, "red"),
        judged(margins, "gp_margin", period, "gp_margin_pct", F.col("gp_margin_pct") > gp_green_above, "orange"),
        judged(margins, "ebitda_margin", period, "ebitda_margin_pct", F.col("ebitda_margin_pct") > ebitda_green_above, "orange"),
        judged(supply, "otif_rate", all_time, "otif_rate_pct", F.col("otif_rate_pct") > otif_green_above, "red"),
        judged(supply, "return_rate", all_time, "return_rate_pct", F.col("return_rate_pct") < returns_green_below, "red"),
    ]
    return reduce(DataFrame.unionByName, rows)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def _lazy():
    from ledgerlens.operators import ledger, subscriptions
    from ledgerlens.sources.tables import load_table

    return ledger, subscriptions, load_table


def churn_rate_pivot_job(spark, root):
    ledger, subs, load = _lazy()
    return churn_rate_pivot(subs.monthly_churn_rate(load(spark, root, "saas_snapshots"), load(spark, root, "saas_plans")))


def mrr_segment_pivot_job(spark, root):
    ledger, subs, load = _lazy()
    return mrr_segment_pivot(
        subs.mrr_by_segment(
            load(spark, root, "saas_snapshots"), load(spark, root, "saas_segments"), load(spark, root, "saas_plans")
        )
    )


def average_retention_curve_job(spark, root):
    ledger, subs, load = _lazy()
    return average_retention_curve(subs.cohort_retention(load(spark, root, "saas_snapshots")))


def cohort_heatmap_job(spark, root):
    ledger, subs, load = _lazy()
    return cohort_heatmap(subs.cohort_retention(load(spark, root, "saas_snapshots")))


def recent_revenue_vs_budget_job(spark, root):
    ledger, subs, load = _lazy()
    trend = ledger.gl_revenue_trend(load(spark, root, "gl_entries"), load(spark, root, "gl_accounts"))
    return recent_revenue_vs_budget(trend).select(
        "fiscal_period", F.col("actual").alias("actual"), F.col("budget").alias("budget")
    )


def recent_opex_by_department_job(spark, root):
    ledger, subs, load = _lazy()
    opex = ledger.gl_opex_by_department(
        load(spark, root, "gl_entries"), load(spark, root, "gl_accounts"), load(spark, root, "cost_centers")
    )
    return recent_opex_by_department(opex)


def latest_pl_flags_job(spark, root):
    ledger, subs, load = _lazy()
    return latest_pl_flags(ledger.gl_pl_summary(load(spark, root, "gl_entries"), load(spark, root, "gl_accounts")))
