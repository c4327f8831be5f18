"""Invariants that must hold on any data: checked over the dirty sample."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from frames import data_root
from ledgerlens.operators import finance_measures as fm
from ledgerlens.operators import membership, pnl, subscriptions
from ledgerlens.sources.tables import load_table


@pytest.fixture(scope="module")
def odd(spark):
    root = os.path.join(data_root(), "odd")
    return lambda name: load_table(spark, root, name)


def test_retention_is_full_at_offset_zero(odd):
    rows = subscriptions.cohort_retention(odd("saas_snapshots")).filter("months_since_start = 0").collect()
    assert rows and all(float(r.retention_pct) == 100.0 for r in rows)
    mil = membership.milestone_retention(odd("member_sheet")).filter("milestone_band = 'Month 0'").collect()
    assert all(r.retained == r.members for r in mil)


def test_december_ytd_equals_the_year(odd):
    ytd = {(r.year, r.month): r.revenue_ytd for r in fm.revenue_ytd(odd("pl_actuals"), odd("pl_accounts")).collect()}
    stmt = fm.income_statement(odd("pl_actuals"), odd("pl_accounts"), by=("year",)).collect()
    for r in stmt:
        if r.year in (2022, 2023, 2024):
            assert ytd[(r.year, 12)] == (r.revenue or 0)


def test_aligned_variance_equals_measures_when_both_facts_cover_the_same_keys(spark, odd):
    act = pnl.clean_actuals(odd("pl_actuals"), odd("pl_accounts"))
    keys = pnl.monthly_actuals(act).select("year", "month", "branch_id", "account_id")
    # Restrict both facts to month x branch x account keys present on both sides.
    budget = odd("pl_budget")
    both = keys.join(
        pnl.monthly_budget(budget).select("year", "month", "branch_id", "account_id"), ["year", "month", "branch_id", "account_id"]
    )
    act_on_both = pnl.with_period(act).join(both, ["year", "month", "branch_id", "account_id"], "left_semi").drop("year", "month")
    bud_on_both = budget.join(
        both.select(F.col("year").cast("smallint").alias("year"), F.col("month").cast("smallint").alias("month"), "branch_id", "account_id"),
        ["year", "month", "branch_id", "account_id"],
        "left_semi",
    )
    aligned = {(r.year, r.category): r.variance_mm for r in pnl.annual_pl_variance(act_on_both, bud_on_both, odd("pl_accounts")).collect()}
    v = fm.variance_measures(act_on_both, bud_on_both, odd("pl_accounts"), by=("year",)).collect()
    for r in v:
        revenue = aligned.get((r.year, "Revenue"))
        if revenue is not None:
            assert round(float(r.revenue_variance) / 1e6, 2) == pytest.approx(revenue, abs=0.011)


def test_loading_twice_equals_loading_once(spark, odd, tmp_path):
    from ledgerlens.sources.parted_table import merge_by_key

    target = str(tmp_path / "subs")
    batch = odd("saas_subscriptions")
    first = merge_by_key(batch, target, "subscription_key")
    again = merge_by_key(batch, target, "subscription_key")
    assert again == 0 and first == batch.select("subscription_key").distinct().count()
