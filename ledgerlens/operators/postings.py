"""Postings that stand far out from the usual amounts of their branch and account.

Usual is the median amount, and the median distance from it is the spread:
both are exact and hardly moved by the outliers they are to find.

A median is selected in two steps, so that no task has to sort all amounts of a
large branch.  Values are counted by their first digits, which shows in which of
these few classes the middle lies; only there are they counted one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.pnl import ACTUAL_COLUMNS, clean_actuals
from ledgerlens.session import materialize
from ledgerlens.sources.tables import load_table

GROUP = ("branch_id", "account_id")
#: A posting is unusual beyond this many spreads.
FAR = 10


def _digit_class(value: str) -> "F.Column":
    """Number of digits and the first three of them: rises with the value, and leaves some 30,000 classes."""
    size = F.abs(value)
    digits = F.length(size.cast("string"))
    first = F.when(digits > 3, F.substring(size.cast("string"), 1, 3).cast("long")).otherwise(size)
    return F.signum(F.col(value)).cast("long") * (digits * 1000 + first)


def doubled_median(rows: DataFrame, value: str, group=GROUP) -> DataFrame:
    """Twice the exact median of a whole-number column per group, as (group, ``twice``).

    That is the sum of the middle two values, or twice the middle one.
    """
    group = list(group)
    rows = rows.select(*group, F.col(value).alias("v"), _digit_class(value).alias("class"))
    classes = rows.groupBy(*group, "class").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy("class"))
    size = F.sum("n").over(Window.partitionBy(*group))
    low, high = F.floor((F.col("size") + 1) / 2), F.floor(F.col("size") / 2) + 1  # ranks of the middle two, from 1
    holds = lambda rank: (F.col("upto") >= rank) & (F.col("upto") - F.col("n") < rank)
    middle = classes.withColumns({"upto": upto, "size": size}).where(holds(low) | holds(high))

    values = rows.join(middle.select(*group, "class"), [*group, "class"], "left_semi").groupBy(*group, "class", "v").agg(F.count("*").alias("n"))
    values = values.join(middle.select(*group, "class", "size", (F.col("upto") - F.col("n")).alias("below")), [*group, "class"])
    within = F.sum("n").over(Window.partitionBy(*group, "class").orderBy("v"))
    ranked = values.withColumn("upto", F.col("below") + within)
    return ranked.groupBy(*group).agg(F.sum(F.col("v") * (holds(low).cast("int") + holds(high).cast("int"))).alias("twice"))


def unusual_postings(actuals: DataFrame, accounts: DataFrame, far: int = FAR) -> DataFrame:
    """Clean postings further than ``far`` spreads from the typical amount of their branch and account.

    Amounts are compared as whole cents, so the boundary is exact.  distance
    counts spreads; where the spread is 0, every other amount is listed, with
    a NULL distance.
    """
    clean = materialize(clean_actuals(actuals, accounts).withColumn("cents", (F.col("amount") * 100).cast("long")), "clean-actuals")
    typical = doubled_median(clean, "cents").withColumnRenamed("twice", "typical")
    # Distances in half cents, and their median doubled again.
    apart = materialize(clean.join(typical, list(GROUP)).withColumn("apart", F.abs(F.col("cents") * 2 - F.col("typical"))), "posting-distances")
    spread = doubled_median(apart, "apart").withColumnRenamed("twice", "spread")
    listed = apart.join(spread, list(GROUP)).where(F.col("apart") * 2 > F.col("spread") * far)
    return listed.select(
        *ACTUAL_COLUMNS,
        (F.col("typical") / 200).alias("typical_amount"),
        F.try_divide(F.col("apart") * 2, F.col("spread")).alias("distance"),
    )


def unusual_postings_job(spark, root):
    return unusual_postings(load_table(spark, root, "pl_actuals"), load_table(spark, root, "pl_accounts"))
