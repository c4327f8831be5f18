"""Next year's monthly budget, learned from what was posted.

The postings of a branch and account are read as a level that grows by a yearly
rate and varies over the months.  Branches share the rate and the pattern of an
account, which are taken from sums over all branches and so are steady even
where a branch posts little; only the level is the branch's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.pnl import clean_actuals, monthly_actuals
from ledgerlens.session import materialize
from ledgerlens.sources.tables import load_table

PAIR = ["branch_id", "account_id"]


def yearly_growth(monthly: DataFrame, last_month: int) -> DataFrame:
    """(account_id, growth): each year's amounts over those of the year before, pooled over branches with both.

    In an unfinished last year only the months that it has reached are
    compared.  Growth is 1 without two years to compare, or if the sign changes.
    """
    yearly = monthly.where(F.col("month") <= last_month).groupBy(*PAIR, "year").agg(F.sum("amount").alias("amount"))
    following = yearly.select(*PAIR, (F.col("year") - 1).alias("year"), F.col("amount").alias("next_amount"))
    pooled = yearly.join(following, [*PAIR, "year"]).groupBy("account_id").agg(F.sum("amount").alias("a"), F.sum("next_amount").alias("b"))
    return pooled.select("account_id", F.when(F.col("a") * F.col("b") > 0, F.col("b") / F.col("a")).otherwise(1.0).alias("growth"))


def next_year_budget(actuals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Twelve proposals for every branch and account with postings in the latest year, in the sign of the postings.

    A month without postings counts as 0.  Level, yearly growth and monthly
    pattern multiply; amounts that follow such a product exactly are continued
    exactly.
    """
    monthly = monthly_actuals(clean_actuals(actuals, accounts)).select(*PAIR, "year", "month", F.col("actual").cast("double").alias("amount"))
    monthly = materialize(monthly, "monthly-actuals")
    months = monthly.select("year", "month").distinct()
    latest = months.agg(F.max(F.struct("year", "month")).alias("m")).first()["m"]
    year, last_month = (latest["year"], latest["month"]) if latest else (0, 12)

    growth = yearly_growth(monthly, last_month)
    # Amounts of all years at the level of the latest year.
    level = monthly.join(growth, "account_id", "left").na.fill(1.0, ["growth"])
    level = level.withColumn("amount", F.col("amount") * F.pow("growth", F.lit(year) - F.col("year")))

    # An account's pattern: its mean amount in each calendar month, over the years that have reached the month.
    years = months.groupBy("month").agg(F.count("*").alias("years"))
    pattern = level.groupBy("account_id", "month").agg(F.sum("amount").alias("amount")).join(years, "month")
    pattern = pattern.select("account_id", "month", (F.col("amount") / F.col("years")).alias("usual"))

    # A branch's share of the account, over the time since its first year.
    pairs = level.groupBy(*PAIR).agg(F.sum("amount").alias("amount"), F.min("year").alias("since"), F.max("year").alias("until"), F.first("growth").alias("growth"))
    usual_since = months.withColumnRenamed("year", "of").join(pattern, "month").join(months.select(F.col("year").alias("since")).distinct(), F.col("of") >= F.col("since"))
    usual_since = usual_since.groupBy("account_id", "since").agg(F.sum("usual").alias("usual_since"))
    current = pairs.where(F.col("until") == year).join(usual_since, ["account_id", "since"])
    share = F.coalesce(F.try_divide("amount", "usual_since"), F.lit(0.0))
    current = current.select(*PAIR, (share * F.col("growth")).alias("scale"), F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    proposed = F.coalesce(F.col("scale") * F.col("usual"), F.lit(0.0))
    return current.join(pattern, ["account_id", "month"], "left").select(
        F.lit(year + 1).alias("year"), "month", *PAIR, F.round(proposed.cast("decimal(30,6)"), 2).cast("decimal(24,2)").alias("proposed_budget")
    )


def next_year_budget_job(spark, root):
    return next_year_budget(load_table(spark, root, "pl_actuals"), load_table(spark, root, "pl_accounts"))
