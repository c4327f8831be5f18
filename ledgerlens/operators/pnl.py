"""P&L reporting: a bank's daily postings against its monthly budget.

Inputs are the daily actual postings (``pl_actuals``), the monthly budget
(``pl_budget``) and the account and branch dimensions.  Amounts are signed:
revenue positive, costs negative, so ``actual - budget`` is favourable when
positive.

Two facts of different grain are compared by first summing the daily
actuals to month x branch x account and only then joining the budget on
those keys.  Joining the daily rows to the budget before summing would
count each budget row once per posting day; ``fanout=True`` reproduces that
legacy figure on request.

Scale notes: the only large input is ``pl_actuals``.  It is filtered at the
scan (null branch or amount), de-duplicated once (one shuffle, hashed on
the whole row so a hot branch spreads evenly; none for the ingested table,
which holds every posting once) and then reduced by partial aggregation
before any further shuffle.  Dimension joins are left to
Catalyst's size-checked broadcast decision (``autoBroadcastJoinThreshold``
and AQE), falling back to a sort-merge join when a dimension outgrows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expr import (
    millions,
    pct_double,
    ratio,
    sum_if,
    year_month,
)
from ledgerlens.sources.tables import load_table

# The five P&L categories in statement order, and the short names used in roll-up columns.
CATEGORIES = ("Revenue", "Provision", "OpEx", "D&A", "Tax")
CATEGORY_SHORT = {"Revenue": "revenue", "Provision": "provision", "OpEx": "opex", "D&A": "da", "Tax": "tax"}

ACTUAL_COLUMNS = ("txn_date", "branch_id", "account_id", "amount", "source_file", "loaded_at")
MONTH_KEYS = ("year", "month", "branch_id", "account_id")


# ---------------------------------------------------------------------------
# Cleaning and alignment
# ---------------------------------------------------------------------------


def valid_posting(df: DataFrame) -> "F.Column":
    return F.col("branch_id").isNotNull() & F.col("amount").isNotNull()


def clean_actuals(actuals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct postings with a branch, an amount and a known account.

    A posting delivered twice is one row; postings that share date, branch
    and account but differ elsewhere are all kept.  Postings with a ``year``
    column come from the ingested table or its yearly export, which hold each
    posting once, so they are read without a shuffle.
    """
    known = accounts.select("account_id")
    valid = (
        actuals.select(*ACTUAL_COLUMNS)
        .filter(valid_posting(actuals))
        .join(known, "account_id", "left_semi")
        .select(*ACTUAL_COLUMNS)
    )
    return valid if "year" in actuals.columns else valid.distinct()


def with_period(df: DataFrame, date_col: str = "txn_date") -> DataFrame:
    d = F.col(date_col)
    return df.withColumns({"year": F.year(d), "month": F.month(d)})


def dated_in(df: DataFrame, year: int | None, date_col: str = "txn_date") -> DataFrame:
    """Rows dated in ``year`` as a date-range predicate, which the Parquet scan can use to skip data.

    A table with a ``year`` column is also filtered on it, which skips the folders of other years.
    """
    if year is None:
        return df
    if "year" in df.columns:
        df = df.filter(F.col("year") == year)
    d = F.col(date_col)
    return df.filter((d >= F.lit(f"{int(year):04d}-01-01").cast("date")) & (d < F.lit(f"{int(year) + 1:04d}-01-01").cast("date")))


def actuals_by_category(actuals: DataFrame, accounts: DataFrame, year: int | None = None) -> DataFrame:
    """Clean postings (of one year when given) with year, month, category and subcategory attached."""
    return with_period(clean_actuals(dated_in(actuals, year), accounts)).join(
        accounts.select("account_id", "category", "subcategory"), "account_id"
    )


def enrich_actuals(actuals: DataFrame, accounts: DataFrame, branches: DataFrame) -> DataFrame:
    """Every clean posting with its period, account category and branch region.

    Postings of a branch missing from the branch table are kept with a NULL
    region.  The branch table is broadcast while it is under the size
    threshold; beyond it the left join is a sort-merge join whose hot branch
    partitions adaptive execution splits.
    """
    acc = accounts.select("account_id", "category", "subcategory")
    br = branches.select("branch_id", "region", "branch_type")
    out = with_period(clean_actuals(actuals, accounts))
    return out.join(acc, "account_id").join(br, "branch_id", "left").select(
        "txn_date",
        "branch_id",
        "account_id",
        "amount",
        "year",
        "month",
        year_month("year", "month").alias("period"),
        "category",
        "subcategory",
        "region",
        "branch_type",
    )


def monthly_actuals(clean: DataFrame) -> DataFrame:
    """Actuals summed per year, month, branch and account (with a posting count)."""
    return (
        with_period(clean)
        .groupBy(*MONTH_KEYS)
        .agg(F.sum("amount").alias("actual"), F.count(F.lit(1)).alias("postings"))
    )


def distinct_budget(budget: DataFrame) -> DataFrame:
    """The budget with exact repeated rows removed."""
    return budget.distinct()


def monthly_budget(budget: DataFrame) -> DataFrame:
    """Budget summed per year, month, branch and account, each distinct row once."""
    return (
        distinct_budget(budget)
        .select(
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            "branch_id",
            "account_id",
            "budget_amount",
        )
        .groupBy(*MONTH_KEYS)
        .agg(F.sum("budget_amount").alias("budget"))
    )


def aligned(
    actuals: DataFrame, budget: DataFrame, accounts: DataFrame, fanout: bool = False, year: int | None = None
) -> DataFrame:
    """Month x branch x account rows present in both facts, with category attached.

    Each budget row counts once.  With ``fanout=True`` the budget is counted
    once per daily posting instead, reproducing a join of daily rows to the
    monthly budget before summing.  ``year`` restricts both facts at the scan.
    """
    act = monthly_actuals(clean_actuals(dated_in(actuals, year), accounts))
    if year is not None:
        budget = budget.filter(F.col("year") == year)
    bud = monthly_budget(budget)
    out = act.join(bud, list(MONTH_KEYS))
    if fanout:
        out = out.withColumn("budget", F.col("budget") * F.col("postings"))
    return out.join(accounts.select("account_id", "category", "subcategory"), "account_id")


def _variance_cols(scale: int = 2, pct_scale: int = 1) -> list:
    return [
        millions("actual", scale).alias("actual_mm"),
        millions("budget", scale).alias("budget_mm"),
        millions(F.col("actual") - F.col("budget"), scale).alias("variance_mm"),
        pct_double(F.col("actual") - F.col("budget"), F.abs("budget"), pct_scale).alias("variance_pct"),
    ]


# ---------------------------------------------------------------------------
# Variance queries
# ---------------------------------------------------------------------------


def annual_pl_variance(actuals, budget, accounts, fanout: bool = False) -> DataFrame:
    """Actual against budget per year and category, in millions."""
    return (
        aligned(actuals, budget, accounts, fanout)
        .groupBy("year", "category")
        .agg(F.sum("actual").alias("actual"), F.sum("budget").alias("budget"))
        .select(F.col("year").cast("int"), "category", *_variance_cols())
    )


def monthly_revenue_variance(actuals, budget, accounts, fanout: bool = False, category: str = "Revenue") -> DataFrame:
    """Monthly revenue actual against budget, in millions; only the category's postings are shuffled."""
    return (
        aligned(actuals, budget, accounts.filter(F.col("category") == category), fanout)
        .groupBy("year", "month")
        .agg(F.sum("actual").alias("actual"), F.sum("budget").alias("budget"))
        .select(
            year_month("year", "month").alias("year_month"),
            F.col("year").cast("int"),
            F.col("month").cast("int"),
            millions("actual").alias("actual_revenue_mm"),
            millions("budget").alias("budget_revenue_mm"),
            millions(F.col("actual") - F.col("budget")).alias("variance_mm"),
        )
    )


# Waterfall lines: (label, sort order, categories summed).  Net Revenue sorts
# before Provision although it includes it; there is no Net Income line.
WATERFALL_LINES = (
    ("Revenue", 1.0, ("Revenue",)),
    ("Net Revenue", 1.5, ("Revenue", "Provision")),
    ("Provision", 2.0, ("Provision",)),
    ("OpEx", 3.0, ("OpEx",)),
    ("EBITDA", 3.5, ("Revenue", "Provision", "OpEx")),
    ("D&A", 4.0, ("D&A",)),
    ("Pre-Tax Income", 4.5, ("Revenue", "Provision", "OpEx", "D&A")),
    ("Tax", 5.0, ("Tax",)),
)


def pl_waterfall(actuals, accounts, year: int = 2024, lines=WATERFALL_LINES) -> DataFrame:
    """Category totals of one year plus the Net Revenue, EBITDA and Pre-Tax subtotals, in millions.

    One pass sums each category; a small line-to-category map then rolls the
    category totals up into every line, so the fact is scanned once.
    """
    cat_totals = (
        actuals_by_category(actuals, accounts, year)
        .groupBy("category")
        .agg(F.sum("amount").alias("total"))
    )
    # Each category total is expanded to the lines it feeds (a literal list, no join).
    feeds = F.array(
        *[
            F.struct(F.lit(label).alias("line"), F.lit(float(order)).alias("sort_order"), F.lit(cat).alias("category"))
            for label, order, cats in lines
            for cat in cats
        ]
    )
    mapping = F.filter(feeds, lambda m: m["category"] == F.col("category"))
    return (
        cat_totals.select("total", F.explode(mapping).alias("m"))
        .select("total", "m.line", "m.sort_order")
        .groupBy("line", "sort_order")
        .agg(F.sum("total").alias("total"))
        .select(F.col("line").alias("category"), millions("total", 1).alias("actual_mm"), "sort_order")
    )


def top_variance_drivers(actuals, budget, accounts, year: int = 2024, n: int = 15, fanout: bool = False) -> DataFrame:
    """The ``n`` accounts with the largest absolute variance in one year."""
    per_account = (
        aligned(actuals, budget, accounts, fanout, year)
        .groupBy("account_id")
        .agg(F.sum("actual").alias("actual"), F.sum("budget").alias("budget"))
        .withColumn("variance", F.col("actual") - F.col("budget"))
        .orderBy(F.abs("variance").desc(), F.col("account_id").asc())
        .limit(n)
    )
    return per_account.join(accounts, "account_id").select(
        "account_code",
        "account_name",
        "category",
        "subcategory",
        millions("actual", 3).alias("actual_mm"),
        millions("budget", 3).alias("budget_mm"),
        millions("variance", 3).alias("variance_mm"),
        pct_double("variance", F.abs("budget"), 1).alias("variance_pct"),
    )


def regional_pl_variance(actuals, budget, accounts, branches, year: int = 2024, fanout: bool = False) -> DataFrame:
    """One year's actual against budget per region and category, in millions."""
    return (
        aligned(actuals, budget, accounts, fanout, year)
        .join(branches.select("branch_id", "region"), "branch_id")
        .groupBy("region", "category")
        .agg(F.sum("actual").alias("actual"), F.sum("budget").alias("budget"))
        .select(
            "region",
            "category",
            millions("actual").alias("actual_mm"),
            millions("budget").alias("budget_mm"),
            millions(F.col("actual") - F.col("budget")).alias("variance_mm"),
        )
    )


def branch_category_totals(actuals, accounts, year: int | None = None) -> DataFrame:
    """Clean postings (of one year when given) summed per branch and category.

    Region and branch-type reports reduce postings to this small table before
    the branch dimension is joined, so a branch holding a large share of the
    postings is combined map-side and never meets the join as raw rows.
    """
    return (
        actuals_by_category(actuals, accounts, year)
        .groupBy("branch_id", "category")
        .agg(F.sum("amount").alias("amount"))
    )


def _year_postings_with_branch(actuals, accounts, branches, year: int) -> DataFrame:
    return branch_category_totals(actuals, accounts, year).join(
        branches.select("branch_id", "region", "branch_type"), "branch_id"
    )


def net_income_by_branch_type(actuals, accounts, branches, year: int = 2024) -> DataFrame:
    """Net income per region and branch type, in total and per posting branch.

    Postings are first summed per branch, so the distinct branch count is a
    plain count over the per-branch rows.
    """
    per_branch = (
        _year_postings_with_branch(actuals, accounts, branches, year)
        .groupBy("region", "branch_type", "branch_id")
        .agg(F.sum("amount").alias("net_income"))
    )
    return (
        per_branch.groupBy("region", "branch_type")
        .agg(F.count(F.lit(1)).alias("branch_count"), F.sum("net_income").alias("ni"))
        .select(
            "region",
            "branch_type",
            F.col("branch_count").cast("bigint"),
            millions("ni", 2).alias("total_net_income_mm"),
            ratio("ni", F.col("branch_count") * 1_000_000, 3).cast("double").alias("ni_per_branch_mm"),
        )
    )


def cost_to_income_by_region(actuals, accounts, branches, year: int = 2024) -> DataFrame:
    """Revenue, operating expense and cost-to-income ratio per region; a region needs both."""
    return (
        _year_postings_with_branch(actuals, accounts, branches, year)
        .groupBy("region")
        .agg(
            sum_if(F.col("category") == "Revenue", "amount").alias("revenue"),
            F.abs(sum_if(F.col("category") == "OpEx", "amount")).alias("opex"),
        )
        .filter(F.col("revenue").isNotNull() & F.col("opex").isNotNull())
        .select(
            "region",
            millions("revenue", 1).alias("revenue_mm"),
            millions("opex", 1).alias("opex_mm"),
            pct_double("opex", "revenue", 1).alias("cost_to_income_ratio_pct"),
        )
    )


def yoy_growth(actuals, accounts, years=(2023, 2024)) -> DataFrame:
    """Year-over-year growth per category for the given years.

    The prior year is read through a range frame on the year within each
    category, so a missing year gives NULL rather than an older year.
    """
    yearly = (
        actuals_by_category(actuals, accounts)
        .groupBy("year", "category")
        .agg(F.sum("amount").alias("current"))
    )
    prior_w = Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    return (
        yearly.withColumn("prior", F.sum("current").over(prior_w))
        .filter(F.col("year").isin(list(years)))
        .select(
            F.col("year").cast("int"),
            "category",
            millions("current", 1).alias("current_mm"),
            millions("prior", 1).alias("prior_mm"),
            pct_double(F.col("current") - F.col("prior"), F.abs("prior"), 1).alias("yoy_growth_pct"),
        )
    )


def opex_breakdown(actuals, budget, accounts, year: int = 2024, fanout: bool = False, category: str = "OpEx") -> DataFrame:
    """One year's operating expense per subcategory against budget, with its share of all OpEx.

    The share's denominator is every OpEx posting of the year, budgeted or
    not; it is a window total over the handful of subcategory rows.  Only the
    category's postings are de-duplicated, once for both sums.
    """
    chosen = accounts.filter(F.col("category") == category)
    monthly = monthly_actuals(clean_actuals(dated_in(actuals, year), chosen))
    planned = monthly_budget(budget.filter(F.col("year") == year)).withColumn("matched", F.lit(True))
    count = F.col("postings") if fanout else F.lit(1)
    return (
        monthly.join(planned, list(MONTH_KEYS), "left")
        .join(chosen.select("account_id", "subcategory"), "account_id")
        .groupBy("subcategory")
        .agg(
            F.sum("actual").alias("all_actual"),
            F.sum(F.when(F.col("matched"), F.col("actual"))).alias("actual"),
            F.sum(F.col("budget") * count).alias("budget"),
            F.count("matched").alias("matched"),
        )
        .withColumn("total", F.sum("all_actual").over(Window.partitionBy()))
        .filter(F.col("matched") > 0)
        .select(
            "subcategory",
            millions("actual").alias("actual_mm"),
            millions("budget").alias("budget_mm"),
            millions(F.col("actual") - F.col("budget")).alias("variance_mm"),
            pct_double(F.col("actual") - F.col("budget"), F.abs("budget"), 1).alias("variance_pct"),
            pct_double("actual", "total", 1).alias("pct_of_total_opex"),
        )
    )


def rolling_revenue(actuals, budget, accounts, fanout: bool = False, category: str = "Revenue") -> DataFrame:
    """Monthly matched revenue and budget with a three-row rolling mean of actual revenue.

    Months that have matched rows but no revenue rows count as 0.  The window
    runs over the monthly result (a few dozen rows), not over postings.
    """
    monthly = (
        aligned(actuals, budget, accounts, fanout)
        .groupBy("year", "month")
        .agg(
            F.coalesce(sum_if(F.col("category") == category, "actual"), F.lit(0)).alias("actual"),
            F.coalesce(sum_if(F.col("category") == category, "budget"), F.lit(0)).alias("budget"),
        )
        .withColumn("year_month", year_month("year", "month"))
    )
    w = Window.orderBy("year_month").rowsBetween(-2, 0)
    return monthly.select(
        "year_month",
        millions("actual").alias("actual_rev_mm"),
        millions("budget").alias("budget_rev_mm"),
        millions(F.avg("actual").over(w)).alias("rolling_3m_avg_mm"),
        pct_double(F.col("actual") - F.col("budget"), F.abs("budget"), 1).alias("monthly_var_pct"),
    )


# ---------------------------------------------------------------------------
# Roll-ups published with the P&L report
# ---------------------------------------------------------------------------


def pl_cube(actuals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Clean postings summed per year, month, branch, category and subcategory.

    Every roll-up below is a sum over this cube, so a report that publishes
    several of them de-duplicates the postings once and rolls up the cube.
    """
    return (
        actuals_by_category(actuals, accounts)
        .groupBy("year", "month", "branch_id", "category", "subcategory")
        .agg(F.sum("amount").alias("amount"))
    )


def monthly_pl_pivot(actuals, budget, accounts, cube: DataFrame | None = None) -> DataFrame:
    """Per month with actuals: whole-unit actual and budget totals of the five categories.

    Rounding is half to even on the exact monthly sum; the budget counts once.
    ``cube`` is an already computed :func:`pl_cube` of ``actuals``.
    """
    cube = cube if cube is not None else pl_cube(actuals, accounts)
    act = (
        cube
        .groupBy("year", "month")
        .agg(*_per_category_rounded("amount", "a_"))
    )
    bud = (
        distinct_budget(budget)
        .join(accounts.select("account_id", "category"), "account_id")
        .groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
        .agg(*_per_category_rounded("budget_amount", "b_"))
    )
    bcols = [f"b_{CATEGORY_SHORT[c]}" for c in CATEGORIES]
    return act.join(bud, ["year", "month"], "left").select(
        year_month("year", "month").alias("period"),
        *[f"a_{CATEGORY_SHORT[c]}" for c in CATEGORIES],
        *[F.coalesce(F.col(b), F.lit(0).cast("bigint")).alias(b) for b in bcols],
    )


def _per_category_rounded(value: str, prefix: str) -> list:
    """Each category's exact sum rounded half to even to whole units, 0 when absent."""
    return [
        F.coalesce(
            F.bround(sum_if(F.col("category") == cat, value), 0).cast("bigint"),
            F.lit(0).cast("bigint"),
        ).alias(f"{prefix}{CATEGORY_SHORT[cat]}")
        for cat in CATEGORIES
    ]


def regional_pl_pivot(actuals, accounts, branches, year: int = 2024, cube: DataFrame | None = None) -> DataFrame:
    """One year's actuals per region and category in whole units; every region is listed."""
    totals = (
        branch_category_totals(actuals, accounts, year)
        if cube is None
        else cube.filter(F.col("year") == year).groupBy("branch_id", "category").agg(F.sum("amount").alias("amount"))
    )
    sums = (
        totals
        .join(branches.select("branch_id", "region"), "branch_id")
        .groupBy("region")
        .agg(*_per_category_rounded("amount", "a_"))
    )
    cols = [f"a_{CATEGORY_SHORT[c]}" for c in CATEGORIES]
    regions = branches.select("region").distinct()
    return regions.join(sums, "region", "left").select(
        "region", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in cols]
    )


def opex_by_subcategory(actuals, accounts, year: int = 2024, category: str = "OpEx", cube: DataFrame | None = None) -> DataFrame:
    """One year's operating expense per subcategory in whole units (half to even), largest cost first."""
    rows = actuals_by_category(actuals, accounts, year) if cube is None else cube.filter(F.col("year") == year)
    return (
        rows
        .filter(F.col("category") == category)
        .groupBy("subcategory")
        .agg(F.bround(F.sum("amount"), 0).cast("bigint").alias("amount"))
        .orderBy("amount")
    )


def _truncated(value: str, cat: str) -> "F.Column":
    # Casting a decimal to bigint truncates toward zero.
    return F.coalesce(sum_if(F.col("category") == cat, value).cast("bigint"), F.lit(0).cast("bigint"))


def year_summary(actuals, accounts, years=(2022, 2023, 2024), cube: DataFrame | None = None) -> DataFrame:
    """Per year: category totals truncated to whole units, EBITDA and net income from the truncated values."""
    spark = actuals.sparkSession
    rows = actuals_by_category(actuals, accounts) if cube is None else cube
    sums = (
        rows
        .filter(F.col("year").isin(list(years)))
        .groupBy("year")
        .agg(*[_truncated("amount", c).alias(s) for c, s in zip(CATEGORIES, ("rev", "prov", "opex", "da", "tax"))])
    )
    wanted = spark.createDataFrame([(int(y),) for y in years], "year int")
    zero = F.lit(0).cast("bigint")
    filled = wanted.join(sums, "year", "left").select(
        "year", *[F.coalesce(F.col(c), zero).alias(c) for c in ("rev", "prov", "opex", "da", "tax")]
    )
    return filled.withColumns(
        {
            "ebitda": F.col("rev") + F.col("prov") + F.col("opex"),
            "ni": F.col("rev") + F.col("prov") + F.col("opex") + F.col("da") + F.col("tax"),
        }
    )


def budget_year_summary(budget, accounts, year: int = 2024) -> DataFrame:
    """One year's budget: category totals truncated to whole units, with EBITDA and net income."""
    per_cat = (
        distinct_budget(budget)
        .filter(F.col("year") == year)
        .join(accounts.select("account_id", "category"), "account_id")
    )
    names = ("revenue", "provision", "opex", "da", "tax")
    one = per_cat.agg(*[_truncated("budget_amount", c).alias(s) for c, s in zip(CATEGORIES, names)])
    return one.select(
        *names,
        (F.col("revenue") + F.col("provision") + F.col("opex") + F.col("da") + F.col("tax")).alias("ni"),
        (F.col("revenue") + F.col("provision") + F.col("opex")).alias("ebitda"),
    )


# ---------------------------------------------------------------------------
# Jobs: read the tables under a folder and run one report
# ---------------------------------------------------------------------------


def _pl(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, root, n) for n in names]


def annual_pl_variance_job(spark, root):
    return annual_pl_variance(*_pl(spark, root, "pl_actuals", "pl_budget", "pl_accounts"))


def monthly_revenue_variance_job(spark, root):
    return monthly_revenue_variance(*_pl(spark, root, "pl_actuals", "pl_budget", "pl_accounts"))


def pl_waterfall_job(spark, root):
    return pl_waterfall(*_pl(spark, root, "pl_actuals", "pl_accounts"))


def top_variance_drivers_job(spark, root):
    return top_variance_drivers(*_pl(spark, root, "pl_actuals", "pl_budget", "pl_accounts"))


def regional_pl_variance_job(spark, root):
    return regional_pl_variance(*_pl(spark, root, "pl_actuals", "pl_budget", "pl_accounts", "pl_branches"))


def net_income_by_branch_type_job(spark, root):
    return net_income_by_branch_type(*_pl(spark, root, "pl_actuals", "pl_accounts", "pl_branches"))


def cost_to_income_by_region_job(spark, root):
    return cost_to_income_by_region(*_pl(spark, root, "pl_actuals", "pl_accounts", "pl_branches"))


def yoy_growth_job(spark, root):
    return yoy_growth(*_pl(spark, root, "pl_actuals", "pl_accounts"))


def opex_breakdown_job(spark, root):
    return opex_breakdown(*_pl(spark, root, "pl_actuals", "pl_budget", "pl_accounts"))


def rolling_revenue_job(spark, root):
    return rolling_revenue(*_pl(spark, root, "pl_actuals", "pl_budget", "pl_accounts"))


def monthly_pl_pivot_job(spark, root):
    return monthly_pl_pivot(*_pl(spark, root, "pl_actuals", "pl_budget", "pl_accounts"))


def regional_pl_pivot_job(spark, root):
    return regional_pl_pivot(*_pl(spark, root, "pl_actuals", "pl_accounts", "pl_branches"))


def opex_by_subcategory_job(spark, root):
    return opex_by_subcategory(*_pl(spark, root, "pl_actuals", "pl_accounts"))


def year_summary_job(spark, root):
    return year_summary(*_pl(spark, root, "pl_actuals", "pl_accounts"))


def budget_year_summary_job(spark, root):
    return budget_year_summary(*_pl(spark, root, "pl_budget", "pl_accounts"))


def enrich_actuals_job(spark, root):
    return enrich_actuals(*_pl(spark, root, "pl_actuals", "pl_accounts", "pl_branches"))


def pl_restatement(actuals: DataFrame, accounts: DataFrame) -> DataFrame:
    """What each loading month added to a posting month's category, and the total known by then.

    Loading months are those of UTC, whatever the session's time zone.
    """
    loaded = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    added = (
        clean_actuals(actuals, accounts)
        .join(accounts.select("account_id", "category"), "account_id")
        .groupBy(
            year_month(F.year("txn_date"), F.month("txn_date")).alias("posting_month"),
            "category",
            year_month(F.year(loaded), F.month(loaded)).alias("loaded_month"),
        )
        .agg(F.count(F.lit(1)).alias("postings"), F.sum("amount").alias("added"))
    )
    line = Window.partitionBy("posting_month", "category")
    to_date, total = F.sum("added").over(line.orderBy("loaded_month")), F.sum("added").over(line)
    money = "decimal(24,2)"
    return added.withColumns({"to_date": to_date, "total": total}).select(
        "posting_month",
        "category",
        "loaded_month",
        "postings",
        F.col("added").cast(money).alias("added_amount"),
        F.col("to_date").cast(money).alias("amount_to_date"),
        ratio("to_date", "total", 2, 100).cast(money).alias("known_pct"),
    )


def pl_restatement_job(spark, root):
    return pl_restatement(load_table(spark, root, "pl_actuals"), load_table(spark, root, "pl_accounts"))
