"""Next year's budget: exact patterns are continued, and last year is foreseen from the years before."""

import datetime as dt
from decimal import Decimal

import builders as b
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.budget_forecast import next_year_budget
from ledgerlens.operators.pnl import clean_actuals
from ledgerlens.sources.tables import load_table

POSTING = "txn_date date, branch_id string, account_id int, amount decimal(14,2), source_file string, loaded_at timestamp"


def amount(branch, account, year, month):
    """Made-up amounts: a level, yearly growth of the account, and a monthly pattern that skips August."""
    level = {"A": 8000, "B": 100, "C": 50_000}[branch] * (1 if account == 1 else -3)
    return level * {1: 1.1, 2: 0.9}[account] ** (year - 2022) * (0 if month == 8 else 10 + month)


def postings(spark, years, factor=1):
    rows = []
    for branch, since in (("A", 2022), ("B", 2022), ("C", 2023)):  # C opened later
        for account in (1, 2):
            for year in years:
                for month in range(1, 13):
                    if year >= since and month != 8:
                        value = Decimal(f"{factor * amount(branch, account, year, month):.2f}")
                        rows.append((dt.date(year, month, 5), branch, account, value, "f", dt.datetime(2025, 1, 1)))
    return spark.createDataFrame(rows, POSTING)


@pytest.mark.parametrize("factor", [1, 2])
def test_exact_patterns_are_continued(spark, factor):
    out = next_year_budget(postings(spark, (2022, 2023, 2024), factor), b.accounts(spark)).collect()
    assert len(out) == 3 * 2 * 12
    for r in out:
        assert r.year == 2025 and float(r.proposed_budget) == pytest.approx(factor * amount(r.branch_id, r.account_id, 2025, r.month), rel=1e-3, abs=0.02)


def test_one_year_does_not_grow_and_closed_branches_get_none(spark):
    one = postings(spark, (2022,))
    out = next_year_budget(one, b.accounts(spark)).where("branch_id = 'A' and account_id = 1 and month = 12").first()
    assert float(out.proposed_budget) == pytest.approx(amount("A", 1, 2022, 12), rel=1e-3)
    closed = postings(spark, (2022, 2023, 2024)).where("branch_id <> 'B' or year(txn_date) < 2024")
    assert {r.branch_id for r in next_year_budget(closed, b.accounts(spark)).select("branch_id").distinct().collect()} == {"A", "C"}
    assert next_year_budget(one.limit(0), b.accounts(spark)).count() == 0


def test_last_year_is_foreseen(spark, sf001):
    actuals, accounts = load_table(spark, sf001, "pl_actuals"), load_table(spark, sf001, "pl_accounts")
    revenue = accounts.where("category = 'Revenue'").select("account_id")
    proposed = next_year_budget(actuals.where("txn_date < '2024-01-01'"), accounts).join(revenue, "account_id").agg(F.sum("proposed_budget")).first()[0]
    posted = clean_actuals(actuals, accounts).where("txn_date >= '2024-01-01'").join(revenue, "account_id").agg(F.sum("amount")).first()[0]
    print("foreseen", proposed / posted)
    assert abs(proposed / posted - 1) < Decimal("0.15")  # a small sample
