"""Finance measures: income statement, budget, variance and time intelligence.

Measures are evaluated per group of ``by`` (default: calendar year and
month).  Actual and budget are summed separately, so a group present on one
side only is kept, unlike the aligned variance reports in
:mod:`ledgerlens.operators.pnl`.  Ratios are fractions and use ``div0``.

Time intelligence (year-to-date, same month last year, previous month,
three-month windows) runs on the monthly aggregate with range frames over a
month index, so a missing month is a gap rather than "the previous row".

Scale notes: actuals are cleaned once (one shuffle) and reduced to one row
per month x category by partial aggregation; every window runs over that
small monthly result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions.expr import blank_add, div0, month_index, sum_if
from ledgerlens.operators.pnl import actuals_by_category, branch_category_totals, distinct_budget
from ledgerlens.sources.tables import load_table

D24 = DecimalType(24, 2)
YM = ("year", "month")

# Revenue streams and cost lines by (category, subcategory) label as the data spells them.
SUBCATEGORY_MEASURES = (
    ("net_interest_income", "Revenue", "Net Interest Income"),
    ("fee_income", "Revenue", "Fee Income"),
    ("trading_revenue", "Revenue", "Trading"),
    ("personnel_cost", "OpEx", "Personnel"),
    ("technology_cost", "OpEx", "Technology"),
)
# Variance status band (fraction) and its labels.
ON_TARGET_BAND = 0.02
FAVORABLE, UNFAVORABLE, ON_TARGET = "▲ Favorable", "▼ Unfavorable", "● On Target"
OVER_BUDGET, UNDER_BUDGET = "▼ Over Budget", "▲ Under Budget"


def _cat(name: str) -> "F.Column":
    return F.col("category") == name


def _apply_filters(rows: DataFrame, filters: dict | None, skip=()) -> DataFrame:
    for c, values in (filters or {}).items():
        if c not in skip:
            rows = rows.filter(F.col(c).isin(list(values)))
    return rows


def category_measures(rows: DataFrame, value: str, by, filters: dict | None, total: str, measures: dict) -> DataFrame:
    """A total that respects every filter plus per-category measures whose own category filter replaces the report's.

    ``measures`` maps an output name to a condition on the row (usually on
    ``category``).  As in a dashboard, "Revenue" grouped by category shows
    the revenue of the whole selection on every category row, and a filter
    on category does not hide it.  Rows are first reduced to one row per
    group and category; the category measures are then window sums over the
    groups without the category column, so no row-level join is needed.
    """
    filters = dict(filters or {})
    by = list(by)
    keyed = "category" in by or "category" in filters
    rows = _apply_filters(rows, filters, skip=("category",) if keyed else ())
    if not keyed:
        return rows.groupBy(*by).agg(
            F.sum(value).cast(D24).alias(total),
            *[sum_if(cond, value).cast(D24).alias(name) for name, cond in measures.items()],
        )
    selected = F.col("category").isin(list(filters["category"])) if "category" in filters else F.lit(True)
    group_cols = by if "category" in by else [*by, "category"]
    measure_cols = {name: F.when(cond, F.col(value)) for name, cond in measures.items()}
    per_cat = rows.groupBy(*group_cols).agg(
        F.sum(value).alias("_v"),
        F.max(selected).alias("_in"),
        *[F.sum(c).alias(f"_{n}") for n, c in measure_cols.items()],
    )
    base = [c for c in by if c != "category"]
    w = Window.partitionBy(*base)
    widened = per_cat.select(
        *group_cols, "_v", "_in", *[F.sum(f"_{n}").over(w).alias(n) for n in measures]
    )
    return (
        widened.groupBy(*by)
        .agg(
            F.sum(F.when(F.col("_in"), F.col("_v"))).cast(D24).alias(total),
            F.max("_in").alias("_keep"),
            *[F.max(n).cast(D24).alias(n) for n in measures],
        )
        .filter(F.col("_keep"))
        .drop("_keep")
    )


def statement_lines() -> dict:
    """Income statement category lines: output name to row condition."""
    return {
        "revenue": _cat("Revenue"),
        "provision": _cat("Provision"),
        "opex": _cat("OpEx"),
        "da": _cat("D&A"),
        "tax": _cat("Tax"),
    }


def statement_rows(actuals, accounts, branches=None) -> DataFrame:
    """Clean postings with period, category and (when branches are given) region and branch type."""
    rows = actuals_by_category(actuals, accounts)
    if branches is not None:
        rows = rows.join(branches.select("branch_id", "region", "branch_type"), "branch_id", "left")
    return rows


def income_statement(actuals, accounts, by=YM, filters=None, branches=None) -> DataFrame:
    """Category totals and the Net Revenue, EBITDA, Pre-Tax and Net Income subtotals.

    In a subtotal a missing part counts 0; the subtotal is NULL only when
    every part is missing.  ``by`` and ``filters`` may name any column of
    :func:`statement_rows`; category lines keep their own category filter.
    """
    rows = statement_rows(actuals, accounts, branches)
    sums = category_measures(rows, "amount", by, filters, "total_actual", statement_lines())
    return sums.withColumns(
        {
            "net_revenue": blank_add("revenue", "provision").cast(D24),
            "ebitda": blank_add("revenue", "provision", "opex").cast(D24),
            "pre_tax_income": blank_add("revenue", "provision", "opex", "da").cast(D24),
            "net_income": blank_add("revenue", "provision", "opex", "da", "tax").cast(D24),
        }
    )


def _budget_rows(budget, accounts) -> DataFrame:
    return distinct_budget(budget).select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "branch_id",
        "account_id",
        "budget_amount",
    ).join(accounts.select("account_id", "category", "subcategory"), "account_id")


def budget_statement(budget, accounts, by=YM, filters=None) -> DataFrame:
    """Total, revenue, OpEx, EBITDA and net income budget.

    The budget is linked to the calendar on year and month, so it cannot be
    asked for at a finer grain than a month.
    """
    if any(c not in ("year", "month", "branch_id", "account_id", "category", "subcategory") for c in by):
        raise ValueError("the budget is monthly; group it by month or coarser")
    rows = _budget_rows(budget, accounts)
    lines = {
        "revenue_budget": _cat("Revenue"),
        "opex_budget": _cat("OpEx"),
        "ebitda_budget": F.col("category").isin("Revenue", "Provision", "OpEx"),
    }
    out = category_measures(rows, "budget_amount", by, filters, "total_budget", lines)
    return out.select(*by, "total_budget", *lines, F.col("total_budget").alias("net_income_budget"))


def _actual_vs_budget(actuals, budget, accounts, by=YM, filters=None) -> DataFrame:
    """Actual and budget per group and measure line, in one aggregation over the union of both facts.

    Every line here names its own categories, so a category filter does not
    apply; other filters apply to both facts.
    """
    other = {k: v for k, v in (filters or {}).items() if k not in ("category", "subcategory")}
    none = F.lit(None).cast("decimal(14,2)")
    act = _apply_filters(actuals_by_category(actuals, accounts), other).select(
        *by, "category", F.col("amount").alias("a"), none.alias("b")
    )
    bud = _apply_filters(_budget_rows(budget, accounts), other).select(
        *by, "category", none.alias("a"), F.col("budget_amount").alias("b")
    )
    both = act.unionByName(bud)
    ebitda = F.col("category").isin("Revenue", "Provision", "OpEx")
    zero = F.lit(0).cast(D24)
    return both.groupBy(*by).agg(
        F.coalesce(sum_if(_cat("Revenue"), "a"), zero).cast(D24).alias("rev_a"),
        F.coalesce(sum_if(_cat("Revenue"), "b"), zero).cast(D24).alias("rev_b"),
        F.coalesce(sum_if(_cat("OpEx"), "a"), zero).cast(D24).alias("opex_a"),
        F.coalesce(sum_if(_cat("OpEx"), "b"), zero).cast(D24).alias("opex_b"),
        F.coalesce(sum_if(ebitda, "a"), zero).cast(D24).alias("ebitda_a"),
        F.coalesce(sum_if(ebitda, "b"), zero).cast(D24).alias("ebitda_b"),
        F.coalesce(F.sum("a"), zero).cast(D24).alias("ni_a"),
        F.coalesce(F.sum("b"), zero).cast(D24).alias("ni_b"),
    )


def variance_measures(actuals, budget, accounts, by=YM, filters=None) -> DataFrame:
    """Revenue, OpEx, EBITDA and net income variance in currency and as fractions of abs(budget).

    OpEx % is (|actual| - |budget|) / |budget|, so an overspend shows a
    negative currency variance and a positive percentage.
    """
    v = _actual_vs_budget(actuals, budget, accounts, by, filters)
    out = v.select(
        *by,
        (F.col("rev_a") - F.col("rev_b")).cast(D24).alias("revenue_variance"),
        (F.col("opex_a") - F.col("opex_b")).cast(D24).alias("opex_variance"),
        (F.col("ebitda_a") - F.col("ebitda_b")).cast(D24).alias("ebitda_variance"),
        (F.col("ni_a") - F.col("ni_b")).cast(D24).alias("net_income_variance"),
        div0(F.col("rev_a") - F.col("rev_b"), F.abs("rev_b")).alias("revenue_variance_pct"),
        div0(F.abs("opex_a") - F.abs("opex_b"), F.abs("opex_b")).alias("opex_variance_pct"),
        div0(F.col("ebitda_a") - F.col("ebitda_b"), F.abs("ebitda_b")).alias("ebitda_variance_pct"),
        div0(F.col("ni_a") - F.col("ni_b"), F.abs("ni_b")).alias("net_income_variance_pct"),
    )
    return out


DATE_FILTERS = ("year", "month")


def _split_filters(filters: dict | None) -> tuple[dict, dict]:
    """(calendar filters, other filters).  Calendar filters are applied after time windows."""
    filters = dict(filters or {})
    dates = {k: v for k, v in filters.items() if k in DATE_FILTERS}
    return dates, {k: v for k, v in filters.items() if k not in DATE_FILTERS}


def _monthly(actuals, accounts, filters=None, branches=None) -> DataFrame:
    """Monthly revenue and net income of the non-calendar selection, with a month index.

    Revenue keeps its own category filter (it always means the Revenue
    category); net income covers every category of the selection.
    """
    _, other = _split_filters(filters)
    rows = statement_rows(actuals, accounts, branches)
    lines = {"revenue": _cat("Revenue"), "net_income": F.lit(True)}
    m = category_measures(rows, "amount", YM, other, "_selected", lines).drop("_selected")
    return m.withColumn("mi", month_index("year", "month"))


def revenue_ytd(actuals, accounts, years=(2022, 2023, 2024), filters=None, branches=None) -> DataFrame:
    """Revenue from 1 January to each month end, for every month of the given years.

    A month filter selects which month ends are reported; the running total
    still starts in January.
    """
    spark = actuals.sparkSession
    dates, _ = _split_filters(filters)
    spine = spark.createDataFrame([(int(y), m) for y in years for m in range(1, 13)], "year int, month int")
    monthly = _monthly(actuals, accounts, filters, branches).select("year", "month", "revenue")
    ytd = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast(D24)
    out = spine.join(monthly, ["year", "month"], "left").select(
        "year", "month", F.coalesce(F.sum("revenue").over(ytd), zero).cast(D24).alias("revenue_ytd")
    )
    return _apply_filters(out, dates)


def prior_year_measures(actuals, accounts, filters=None, branches=None) -> DataFrame:
    """Revenue and net income for the same month a year earlier, with year-over-year changes.

    The prior value is a range frame of exactly one year within each
    calendar month, so a missing year gives NULL.  Calendar filters are
    applied after the frame, so the prior year is read even when it is not
    selected.  A month with postings but no revenue changes from the prior
    revenue to zero, in amount and in percent.
    """
    dates, _ = _split_filters(filters)
    m = _monthly(actuals, accounts, filters, branches)
    py = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    m = m.withColumns({"revenue_py": F.sum("revenue").over(py), "net_income_py": F.sum("net_income").over(py)})
    zero = F.lit(0)
    m = _apply_filters(m, dates)
    return m.select(
        "year",
        "month",
        "revenue",
        F.col("revenue_py").cast(D24),
        (F.coalesce("revenue", zero) - F.col("revenue_py")).cast(D24).alias("revenue_yoy"),
        div0(F.coalesce("revenue", zero) - F.col("revenue_py"), F.abs("revenue_py")).alias("revenue_yoy_pct"),
        "net_income",
        F.col("net_income_py").cast(D24),
        div0(F.coalesce("net_income", zero) - F.col("net_income_py"), F.abs("net_income_py")).alias("net_income_yoy_pct"),
    )


def prior_month_measures(actuals, accounts, filters=None, branches=None) -> DataFrame:
    """Revenue of the previous calendar month and the month-over-month change (calendar filters after the frame)."""
    dates, _ = _split_filters(filters)
    m = _monthly(actuals, accounts, filters, branches)
    pm = Window.orderBy("mi").rangeBetween(-1, -1)
    m = _apply_filters(m.withColumn("revenue_pm", F.sum("revenue").over(pm)), dates)
    return m.select(
        "year",
        "month",
        "revenue",
        F.col("revenue_pm").cast(D24),
        div0(F.coalesce("revenue", F.lit(0)) - F.col("revenue_pm"), F.abs("revenue_pm")).alias("revenue_mom_pct"),
    )


def revenue_rolling_daily_avg(actuals, accounts, months: int = 3, filters=None, branches=None) -> DataFrame:
    """Mean daily revenue over the last ``months`` calendar months, skipping days without revenue.

    Revenue is summed per day first; per month the revenue and the number of
    revenue days are kept, and both are summed over a range frame of month
    indexes before dividing.  Calendar filters select the months reported,
    after the frame.
    """
    dates, other = _split_filters(filters)
    other.pop("category", None)
    daily = (
        _apply_filters(statement_rows(actuals, accounts, branches), other)
        .filter(_cat("Revenue"))
        .groupBy("txn_date")
        .agg(F.sum("amount").alias("rev"))
    )
    monthly = daily.groupBy(F.year("txn_date").alias("year"), F.month("txn_date").alias("month")).agg(
        F.sum("rev").alias("rev"), F.count(F.lit(1)).alias("days")
    ).withColumn("mi", month_index("year", "month"))
    w = Window.orderBy("mi").rangeBetween(-(months - 1), 0)
    out = monthly.select(
        "year", "month", (F.sum("rev").over(w).cast("double") / F.sum("days").over(w)).alias("revenue_3m_daily_avg")
    )
    return _apply_filters(out, dates)


def financial_ratios(actuals, accounts, by=YM, filters=None, branches=None) -> DataFrame:
    """Cost-to-income, EBITDA margin and net income margin as fractions of revenue."""
    s = income_statement(actuals, accounts, by, filters, branches)
    zero = F.lit(0)
    return s.select(
        *by,
        div0(F.abs(F.coalesce("opex", zero)), "revenue").alias("cost_to_income"),
        div0(F.coalesce("ebitda", zero), "revenue").alias("ebitda_margin"),
        div0(F.coalesce("net_income", zero), "revenue").alias("net_income_margin"),
    )


def subcategory_measures(actuals, accounts, by=YM, measures=SUBCATEGORY_MEASURES, filters=None, branches=None) -> DataFrame:
    """Revenue streams and cost lines by exact (category, subcategory) label; NULL when none.

    Each line names its own category and subcategory, so filters on those
    two columns do not apply; other filters do.
    """
    other = {k: v for k, v in (filters or {}).items() if k not in ("category", "subcategory")}
    rows = _apply_filters(statement_rows(actuals, accounts, branches), other)
    return rows.groupBy(*by).agg(
        *[
            sum_if((F.col("category") == cat) & (F.col("subcategory") == sub), "amount").cast(D24).alias(name)
            for name, cat, sub in measures
        ]
    )


def branch_measures(actuals, accounts, branches, year: int = 2024, by=("region", "branch_type"), filters=None) -> DataFrame:
    """Per region and branch type: region-wide revenue, posting branches, revenue and net income per branch.

    ``by`` and ``filters`` may name any column of the branch table.  Region
    revenue ignores the branch type, in the grouping and in the filters: it is
    the sum over all types, taken as a window over the aggregated rows.
    """
    filters, by = dict(filters or {}), list(by)
    types = filters.pop("branch_type", None)
    columns = dict.fromkeys(["branch_id", "branch_type", *by, *filters])
    per_branch = (
        branch_category_totals(actuals, accounts, year)
        .join(_apply_filters(branches.select(*columns), filters), "branch_id")
        .groupBy(*dict.fromkeys([*by, "branch_type", "branch_id"]))
        .agg(
            F.coalesce(sum_if(_cat("Revenue"), "amount"), F.lit(0)).alias("revenue"),
            F.sum("amount").alias("net_income"),
        )
    )
    chosen = F.col("branch_type").isin(list(types)) if types is not None else F.lit(True)
    groups = per_branch.groupBy(*by).agg(
        F.count(F.when(chosen, 1)).alias("branch_count"),
        F.sum(F.when(chosen, F.col("revenue"))).alias("revenue"),
        F.sum(F.when(chosen, F.col("net_income"))).alias("net_income"),
        F.sum("revenue").alias("all_types"),
    )
    return groups.select(
        *by,
        F.sum("all_types").over(Window.partitionBy(*(c for c in by if c != "branch_type"))).cast(D24).alias("region_revenue"),
        F.col("branch_count").cast("bigint"),
        div0("revenue", "branch_count").alias("revenue_per_branch"),
        div0("net_income", "branch_count").alias("net_income_per_branch"),
    ).where("branch_count > 0")


def _revenue_status(pct: "F.Column", band: float) -> "F.Column":
    return F.when(pct > band, FAVORABLE).when(pct < -band, UNFAVORABLE).otherwise(ON_TARGET)


def _opex_status(pct: "F.Column", band: float) -> "F.Column":
    return F.when(pct > band, OVER_BUDGET).when(pct < -band, UNDER_BUDGET).otherwise(ON_TARGET)


def variance_status(actuals, budget, accounts, band: float = ON_TARGET_BAND, by=YM, filters=None) -> DataFrame:
    """Revenue and OpEx status labels per group (default: month), KPI colour code and, when grouped by year, a year label."""
    v = variance_measures(actuals, budget, accounts, by, filters)
    r, o = F.col("revenue_variance_pct"), F.col("opex_variance_pct")
    return v.select(
        *by,
        _revenue_status(r, band).alias("revenue_status"),
        _opex_status(o, band).alias("opex_status"),
        F.when(r > band, 1).when(r < -band, -1).otherwise(0).alias("revenue_kpi_color"),
        *([F.concat(F.lit("FY"), F.col("year").cast("string")).alias("year_label")] if "year" in by else []),
    )


def pl_report_cube(actuals, budget, accounts, branches, band: float = ON_TARGET_BAND) -> DataFrame:
    """The finance report's measures for every selection of year, region and branch type.

    A selection names one value of each, or NULL for all values.  Both facts
    are read once and reduced to one row per year and branch.  Rows per branch
    are then summed over the years as well, so that a branch is one row in
    every selection and counting rows counts distinct branches, in totals too.
    """
    revenue, opex = _cat("Revenue"), _cat("OpEx")
    keys = ["year", "branch_id", "category"]
    posted = actuals_by_category(actuals, accounts).groupBy(*keys).agg(F.sum("amount").cast(D24).alias("a"))
    planned = _budget_rows(budget, accounts).groupBy(*keys).agg(F.sum("budget_amount").cast(D24).alias("b"))
    both = posted.unionByName(planned, allowMissingColumns=True)
    measures = {"revenue": (revenue, "a"), "opex": (opex, "a"), "net_income": (F.lit(True), "a"), "revenue_budget": (revenue, "b"), "opex_budget": (opex, "b")}
    years = both.select("*", F.explode(F.array("year", F.lit(None))).alias("selected"))
    per_branch = years.groupBy(F.col("selected").alias("year"), "branch_id").agg(
        F.count("a").alias("postings"), *(sum_if(condition, value).alias(name) for name, (condition, value) in measures.items())
    )
    placed = per_branch.join(branches.select("branch_id", "region", "branch_type"), "branch_id")
    parts = [["year", "region", "branch_type"], ["year", "region"], ["year", "branch_type"], ["year"]]
    cube = placed.groupingSets(parts, "year", "region", "branch_type").agg(
        F.count(F.when(F.col("postings") > 0, 1)).alias("branch_count"),
        F.grouping("branch_type").alias("all_types"),
        *(F.coalesce(F.sum(name), F.lit(0)).cast(D24).alias(name) for name in measures),
    )
    whole_region = F.max(F.when(F.col("all_types") == 1, F.col("revenue"))).over(Window.partitionBy("year", "region"))
    revenue_pct = div0(F.col("revenue") - F.col("revenue_budget"), F.abs("revenue_budget"))
    opex_pct = div0(F.abs("opex") - F.abs("opex_budget"), F.abs("opex_budget"))
    return cube.select(
        "year",
        "region",
        "branch_type",
        F.coalesce(F.concat(F.lit("FY"), F.col("year").cast("string")), F.lit("All Years")).alias("year_label"),
        "revenue",
        "net_income",
        whole_region.alias("region_revenue"),
        "branch_count",
        div0("revenue", "branch_count").alias("revenue_per_branch"),
        div0("net_income", "branch_count").alias("net_income_per_branch"),
        revenue_pct.alias("revenue_variance_pct"),
        opex_pct.alias("opex_variance_pct"),
        _revenue_status(revenue_pct, band).alias("revenue_status"),
        _opex_status(opex_pct, band).alias("opex_status"),
    )


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def _t(spark, root, *names):
    return [load_table(spark, root, n) for n in names]


def income_statement_job(spark, root):
    return income_statement(*_t(spark, root, "pl_actuals", "pl_accounts"))


def budget_statement_job(spark, root):
    return budget_statement(*_t(spark, root, "pl_budget", "pl_accounts"))


def variance_measures_job(spark, root):
    return variance_measures(*_t(spark, root, "pl_actuals", "pl_budget", "pl_accounts"))


def revenue_ytd_job(spark, root):
    return revenue_ytd(*_t(spark, root, "pl_actuals", "pl_accounts"))


def prior_year_measures_job(spark, root):
    return prior_year_measures(*_t(spark, root, "pl_actuals", "pl_accounts"))


def prior_month_measures_job(spark, root):
    return prior_month_measures(*_t(spark, root, "pl_actuals", "pl_accounts"))


def revenue_rolling_daily_avg_job(spark, root):
    return revenue_rolling_daily_avg(*_t(spark, root, "pl_actuals", "pl_accounts"))


def financial_ratios_job(spark, root):
    return financial_ratios(*_t(spark, root, "pl_actuals", "pl_accounts"))


def subcategory_measures_job(spark, root):
    return subcategory_measures(*_t(spark, root, "pl_actuals", "pl_accounts"))


def branch_measures_job(spark, root):
    return branch_measures(*_t(spark, root, "pl_actuals", "pl_accounts", "pl_branches"))


def variance_status_job(spark, root):
    return variance_status(*_t(spark, root, "pl_actuals", "pl_budget", "pl_accounts"))


def pl_report_cube_job(spark, root):
    return pl_report_cube(*_t(spark, root, "pl_actuals", "pl_budget", "pl_accounts", "pl_branches"))
