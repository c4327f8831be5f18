"""Driver-based budget: month x branch x account budget from daily bases, growth and seasonality.

budget = round(daily base x P&L sign x compounded yearly growth x month
factor x working days, 2).  Growth compounds from the first budget year;
the month factor depends on the account's category and on a label within
its subcategory.  Every branch gets the same account budget.

The grid is the product of branches and account-months: its size is the
output size.  Bases, growth and seasonality are parameters; the defaults fit
the standard chart of 40 accounts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions.expr import first_match, year_month
from ledgerlens.sources.tables import load_table

# Daily base amount per account id 1..40 (before sign, growth and seasonality).
DAILY_BASE = (
    3800, 2900, 2100, 2600, 1800, 900, 1200, 750, 600, 950,
    1400, 450, 420, 310, 280, 2800, 600, 550, 480, 220,
    190, 140, 620, 310, 280, 180, 520, 160, 230, 310,
    120, 180, 140, 210, 290, 120, 110, 380, 140, 880,
)

# Monthly seasonality factors (January..December) by category and subcategory label.
SEASONALITY = (
    ("Revenue", "Trading", (1.15, 1.10, 1.05, 0.95, 0.92, 0.90, 0.92, 0.95, 1.00, 1.08, 1.05, 1.00)),
    ("Revenue", "Fee", (1.08, 1.03, 1.05, 0.98, 0.95, 0.92, 0.90, 0.95, 1.00, 1.05, 1.08, 1.12)),
    ("Revenue", None, (0.97, 0.97, 0.98, 0.99, 1.00, 1.01, 1.02, 1.03, 1.02, 1.01, 1.00, 0.99)),
    ("Provision", None, (1.10, 1.05, 1.00, 0.95, 0.95, 0.98, 1.05, 1.05, 1.00, 0.95, 0.95, 1.00)),
    ("OpEx", "Personnel", (1.25, 0.95, 0.95, 0.95, 0.95, 0.95, 0.95, 0.95, 0.95, 0.95, 0.95, 1.25)),
    ("OpEx", "Marketing", (1.05, 1.00, 1.05, 1.08, 1.10, 1.05, 0.95, 0.90, 0.95, 1.00, 1.05, 1.10)),
    ("OpEx", None, (1.02, 0.98, 0.99, 1.00, 1.00, 1.01, 1.01, 1.00, 1.00, 1.00, 1.00, 1.01)),
)

# Growth by category: second year over the first, third over the second; later years grow like the last one given.
GROWTH = {
    "Revenue": ("1.07", "1.09"),
    "Provision": ("1.15", "1.08"),
    "OpEx": ("1.10", "1.12"),
    "D&A": ("1.08", "1.10"),
    "Tax": ("1.06", "1.08"),
}
DEFAULT_GROWTH = ("1.07", "1.09")

WORKING_DAYS = 22
FACTOR = DecimalType(6, 2)
COMPOUNDED = DecimalType(14, 10)


def default_drivers(spark: SparkSession) -> DataFrame:
    """The daily base per account id as a small parameter table."""
    return spark.createDataFrame(list(enumerate(DAILY_BASE, start=1)), "account_id int, base_daily int")


def _season(month: "F.Column", seasonality) -> "F.Column":
    out = None
    for category, label, factors in seasonality:
        cond = F.col("category") == category
        if label is not None:
            cond = cond & F.col("subcategory").contains(label)
        value = F.element_at(F.array(*[F.lit(f).cast(FACTOR) for f in factors]), month)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out.otherwise(F.lit(1).cast(FACTOR))


def _compounded(rates, years: int) -> list[Decimal]:
    """Growth over the first year for each of ``years`` years; the last rate repeats."""
    out = [Decimal(1)]
    for k in range(years - 1):
        out.append(out[-1] * Decimal(rates[min(k, len(rates) - 1)]))
    return out


def _growth(offset: "F.Column", years: int, growth: dict, default) -> "F.Column":
    def level(rates):
        return F.element_at(F.array(*[F.lit(g).cast(COMPOUNDED) for g in _compounded(rates, years)]), offset + 1)

    return first_match([(F.col("category") == c, level(rates)) for c, rates in growth.items()], level(default))


def driver_based_budget(
    accounts: DataFrame,
    branches: DataFrame,
    drivers: DataFrame | None = None,
    years=(2022, 2023, 2024),
    working_days: int = WORKING_DAYS,
    growth: dict = GROWTH,
    default_growth=DEFAULT_GROWTH,
    seasonality=SEASONALITY,
) -> DataFrame:
    """The budget for every branch, account and month of ``years``, in the budget table's layout.

    ``drivers`` has the daily base of each account (account_id, base_daily).
    The query fails when an account has none, rather than leave it out.
    """
    drivers = drivers if drivers is not None else default_drivers(accounts.sparkSession)
    months = F.array(*[F.struct(F.lit(int(y)).alias("year"), F.lit(m).alias("month")) for y in years for m in range(1, 13)])
    first, span = int(min(years)), int(max(years)) - int(min(years)) + 1
    missing = F.raise_error(F.concat(F.lit("no daily base for account "), F.col("account_id").cast("string")))
    base = F.coalesce(F.col("base_daily").cast(DecimalType(12, 2)), missing.cast(DecimalType(12, 2)))
    daily = (base * F.col("p_l_sign") * F.lit(working_days)).cast(DecimalType(16, 2))
    amount = daily * _growth(F.col("year") - first, span, growth, default_growth) * _season(F.col("month"), seasonality)
    account_months = (
        accounts.join(drivers, "account_id", "left")
        .select("account_id", "category", "subcategory", "p_l_sign", "base_daily", F.explode(months).alias("ym"))
        .select("*", "ym.year", "ym.month")
        .select("year", "month", "account_id", F.round(amount, 2).cast(DecimalType(14, 2)).alias("budget_amount"))
    )
    return branches.select("branch_id").crossJoin(account_months).select(
        year_month("year", "month").alias("period"),
        F.col("year").cast("smallint"),
        F.col("month").cast("smallint"),
        "branch_id",
        "account_id",
        "budget_amount",
    )


def driver_based_budget_job(spark, root):
    return driver_based_budget(load_table(spark, root, "pl_accounts"), load_table(spark, root, "pl_branches"))
