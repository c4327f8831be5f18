"""General ledger P&L: actual against budget by P&L line and fiscal period.

Ledger amounts are stored positive; the sign comes from the account
(debit-normal accounts are negated when a signed figure is wanted).  Fiscal
periods are labelled ``FYyyyy-Qn``; their text order is their time order.

Scale notes: ``gl_entries`` is the large input.  Every query aggregates it
once after a join to the small, fixed account and cost-centre dimensions
(broadcast by Catalyst's size check), so one shuffle of partial aggregates
is all that crosses the network.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions.calendar import fiscal_calendar
from ledgerlens.functions.expr import date_from_key, pct, sum_if
from ledgerlens.sources.tables import load_table

D28_2, D28_1 = DecimalType(28, 2), DecimalType(28, 1)

ACTUAL, BUDGET = "Actual", "Budget"


def _signed(c: str) -> "F.Column":
    return F.when(F.col("is_debit_normal"), -F.col(c)).otherwise(F.col(c))


def gl_pl_summary(gl: DataFrame, accounts: DataFrame, by_account: bool = False) -> DataFrame:
    """Signed actual against signed budget per P&L line and fiscal period.

    Actuals are split by display order, budgets are not, so two accounts that
    share a line each compare with their joint budget.  ``by_account=True``
    matches budgets per display order instead.
    """
    acc = accounts.select("account_key", "pl_category", "pl_line", "account_type", "is_debit_normal", "display_order")
    rows = gl.join(acc, "account_key")
    keys = ["pl_category", "pl_line", "account_type", "is_debit_normal", "display_order", "fiscal_period"]
    actual = rows.filter(F.col("scenario") == ACTUAL).groupBy(*keys).agg(F.sum("amount_usd").alias("actual"))
    bkeys = ["pl_category", "pl_line", "account_type", "fiscal_period"] + (["display_order"] if by_account else [])
    budget = (
        rows.filter(F.col("scenario") == BUDGET)
        .groupBy(*bkeys)
        .agg(F.sum("amount_usd").alias("budget"))
        .select("pl_line", "fiscal_period", *(["display_order"] if by_account else []), "budget")
    )
    on = ["pl_line", "fiscal_period"] + (["display_order"] if by_account else [])
    joined = actual.join(budget, on, "left")
    sign = F.when(F.col("is_debit_normal"), F.lit(-1)).otherwise(F.lit(1))
    variance = F.round(sign * F.col("actual") - sign * F.coalesce("budget", F.lit(0)), 2)
    budget_signed = sign * F.col("budget")
    return joined.select(
        *keys,
        (sign * F.col("actual")).cast(D28_2).alias("actual_signed"),
        budget_signed.cast(D28_2).alias("budget_signed"),
        variance.cast(D28_2).alias("variance"),
        pct(variance, F.abs(budget_signed), 2).cast(D28_2).alias("variance_pct"),
    )


def gl_revenue_trend(gl: DataFrame, accounts: DataFrame, account_type: str = "Revenue") -> DataFrame:
    """Unsigned revenue per fiscal period and scenario (the debit-normal returns account adds, unsigned)."""
    rev = accounts.filter(F.col("account_type") == account_type).select("account_key")
    return (
        gl.join(rev, "account_key", "left_semi")
        .groupBy("fiscal_period", "scenario")
        .agg(F.round(F.sum("amount_usd"), 2).cast(D28_2).alias("revenue"))
    )


def gl_kpi_summary(gl: DataFrame, accounts: DataFrame) -> DataFrame:
    """Revenue, COGS, gross profit, EBITDA and margins of the latest fiscal period with actuals.

    Amounts are unsigned sums by account type, so returns add to revenue and
    depreciation (typed OpEx) is deducted before EBITDA.  A type without
    entries is NULL and so is everything that depends on it.
    """
    actual = gl.filter(F.col("scenario") == ACTUAL)
    latest = actual.agg(F.max("fiscal_period").alias("fiscal_period"))
    rows = actual.join(latest, "fiscal_period").join(accounts.select("account_key", "account_type"), "account_key")
    t = F.col("account_type")
    # A global aggregate: exactly one row, even when the ledger has no actuals.
    sums = rows.agg(
        F.max("fiscal_period").alias("fiscal_period"),
        F.round(sum_if(t == "Revenue", "amount_usd"), 2).alias("revenue"),
        F.round(sum_if(t == "COGS", "amount_usd"), 2).alias("cogs"),
        F.round(sum_if(t == "OpEx", "amount_usd"), 2).alias("opex"),
    )
    gp = F.col("revenue") - F.col("cogs")
    ebitda = F.col("revenue") - F.col("cogs") - F.col("opex")
    return sums.select(
        "fiscal_period",
        F.col("revenue").cast(D28_2),
        F.col("cogs").cast(D28_2),
        gp.cast(D28_2).alias("gross_profit"),
        pct(gp, "revenue", 1).cast(D28_1).alias("gp_margin_pct"),
        ebitda.cast(D28_2).alias("ebitda"),
        pct(ebitda, "revenue", 1).cast(D28_1).alias("ebitda_margin_pct"),
    )


def gl_opex_by_department(gl: DataFrame, accounts: DataFrame, cost_centers: DataFrame, account_type: str = "OpEx") -> DataFrame:
    """Operating expense per department, fiscal period and scenario, in long form (nothing subtracted)."""
    opex = accounts.filter(F.col("account_type") == account_type).select("account_key")
    return (
        gl.join(opex, "account_key", "left_semi")
        .join(cost_centers.select("cost_center_key", "department"), "cost_center_key")
        .groupBy("department", "fiscal_period", "scenario")
        .agg(F.round(F.sum("amount_usd"), 2).cast(D28_2).alias("amount"))
    )


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def _gl(spark, root):
    return load_table(spark, root, "gl_entries"), load_table(spark, root, "gl_accounts")


def gl_pl_summary_job(spark, root):
    return gl_pl_summary(*_gl(spark, root))


def gl_revenue_trend_job(spark, root):
    return gl_revenue_trend(*_gl(spark, root))


def gl_kpi_summary_job(spark, root):
    return gl_kpi_summary(*_gl(spark, root))


def gl_opex_by_department_job(spark, root):
    return gl_opex_by_department(*_gl(spark, root), load_table(spark, root, "cost_centers"))


def gl_pl_summary_by_account_job(spark, root):
    """Ledger P&L with each account's budget matched to that account (display order), not its shared line."""
    return gl_pl_summary(*_gl(spark, root), by_account=True)


def gl_department_variance(gl: DataFrame, accounts: DataFrame, cost_centers: DataFrame, account_type: str = "OpEx") -> DataFrame:
    """Operating expense actual against budget per department and fiscal period.

    Costs are positive in the ledger, so variance = budget - actual is
    favourable when positive (spent less than planned); the percentage is
    over the budget, NULL without one.  Periods with only one scenario keep
    the other side as 0.
    """
    long = gl_opex_by_department(gl, accounts, cost_centers, account_type)
    zero = F.lit(0).cast(D28_2)
    wide = long.groupBy("department", "fiscal_period").agg(
        F.coalesce(sum_if(F.col("scenario") == ACTUAL, "amount"), zero).cast(D28_2).alias("actual"),
        F.coalesce(sum_if(F.col("scenario") == BUDGET, "amount"), zero).cast(D28_2).alias("budget"),
    )
    variance = F.col("budget") - F.col("actual")
    return wide.select(
        "department",
        "fiscal_period",
        "actual",
        "budget",
        variance.cast(D28_2).alias("variance"),
        pct(variance, "budget", 1).cast("double").alias("variance_pct"),
    )


def gl_department_variance_job(spark, root):
    return gl_department_variance(*_gl(spark, root), load_table(spark, root, "cost_centers"))


def fiscal_calendar_job(spark, root):
    """The warehouse calendar from the first to the last posting date of the ledger; no entries give no rows."""
    posted = date_from_key("posting_date_key")
    first, last = load_table(spark, root, "gl_entries").agg(F.min(posted), F.max(posted)).first()
    if first is None:
        return fiscal_calendar(spark, _dt.date(2000, 1, 1), _dt.date(2000, 1, 1)).limit(0)
    return fiscal_calendar(spark, first, last)
