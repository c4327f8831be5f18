"""Hand-computed P&L and finance cases: grain alignment, subtotals, rounding and time intelligence."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

import builders as b
from ledgerlens.operators import finance_measures as fm
from ledgerlens.operators import pnl


def d(y, m, day):
    return dt.date(y, m, day)


def test_budget_counts_once_per_month(spark):
    act = b.actuals(spark, [(d(2024, 1, k), "B1", 1, 1_000_000) for k in (2, 3, 4)])
    bud = b.budget(spark, [(2024, 1, "B1", 1, 2_500_000)])
    row = pnl.annual_pl_variance(act, bud, b.accounts(spark)).collect()[0]
    assert (row.actual_mm, row.budget_mm, row.variance_mm, row.variance_pct) == (3.0, 2.5, 0.5, 20.0)


def test_fanout_restores_the_per_posting_budget(spark):
    act = b.actuals(spark, [(d(2024, 1, k), "B1", 1, 1_000_000) for k in (2, 3, 4)])
    bud = b.budget(spark, [(2024, 1, "B1", 1, 2_500_000)])
    row = pnl.annual_pl_variance(act, bud, b.accounts(spark), fanout=True).collect()[0]
    assert (row.budget_mm, row.variance_mm, row.variance_pct) == (7.5, -4.5, -60.0)


def test_dirty_postings_are_cleaned_before_summing(spark):
    rows = [
        (d(2024, 1, 2), "B1", 1, 100),
        (d(2024, 1, 2), "B1", 1, 100),  # the same line delivered twice counts once
        (d(2024, 1, 2), "B1", 1, 100, "actual_adjustments.csv"),  # differs in source: kept
        (d(2024, 1, 2), None, 1, 50),  # no branch
        (d(2024, 1, 2), "B1", 1, None),  # no amount
        (d(2024, 1, 2), "B1", 99, 70),  # unknown account
    ]
    out = pnl.clean_actuals(b.actuals(spark, rows), b.accounts(spark)).collect()
    assert sorted(float(r.amount) for r in out) == [100.0, 100.0]


def test_enrich_keeps_postings_of_unknown_branches(spark):
    act = b.actuals(spark, [(d(2024, 3, 1), "B9", 1, 5), (d(2024, 3, 1), "B1", 16, -5)])
    out = {r.branch_id: r for r in pnl.enrich_actuals(act, b.accounts(spark), b.branches(spark)).collect()}
    assert out["B9"].region is None and out["B9"].period == "2024-03"
    assert out["B1"].region == "North" and out["B1"].category == "OpEx"


def test_waterfall_subtotals_and_no_net_income_line(spark):
    act = b.actuals(
        spark,
        [(d(2024, 1, 2), "B1", 1, 1_000_000), (d(2024, 1, 2), "B1", 13, -100_000),
         (d(2024, 1, 2), "B1", 16, -300_000), (d(2024, 1, 2), "B1", 38, -50_000), (d(2024, 1, 2), "B1", 40, -150_000)],
    )
    rows = {r.category: (r.actual_mm, r.sort_order) for r in pnl.pl_waterfall(act, b.accounts(spark)).collect()}
    assert rows["Net Revenue"] == (0.9, 1.5)
    assert rows["EBITDA"] == (0.6, 3.5)
    assert rows["Pre-Tax Income"] == (0.6, 4.5)
    assert "Net Income" not in rows and len(rows) == 8


def test_half_even_against_truncation(spark):
    act = b.actuals(spark, [(d(2024, 5, 1), "B1", 16, -1.75), (d(2024, 5, 2), "B1", 16, -1.75)])
    opex = pnl.opex_by_subcategory(act, b.accounts(spark)).collect()
    assert [(r.subcategory, r.amount) for r in opex] == [("Personnel", -4)]
    ys = {r.year: r for r in pnl.year_summary(act, b.accounts(spark)).collect()}
    assert ys[2024].opex == -3 and ys[2024].ni == -3 and ys[2022].rev == 0


def test_yoy_prior_is_null_when_the_year_is_missing(spark):
    act = b.actuals(spark, [(d(2022, 6, 1), "B1", 1, 100), (d(2024, 6, 1), "B1", 1, 200)])
    rows = {r.year: r for r in pnl.yoy_growth(act, b.accounts(spark)).collect()}
    assert set(rows) == {2024}
    assert rows[2024].prior_mm is None and rows[2024].yoy_growth_pct is None


def test_rolling_revenue_and_daily_average(spark):
    days = [d(2023, 1, 1) + dt.timedelta(days=k) for k in range(90)]
    act = b.actuals(spark, [(x, "B1", 1, 1_000_000) for x in days])
    bud = b.budget(spark, [(2023, m, "B1", 1, 30_000_000) for m in (1, 2, 3)])
    roll = {r.year_month: r for r in pnl.rolling_revenue(act, bud, b.accounts(spark)).collect()}
    assert roll["2023-03"].rolling_3m_avg_mm == 30.0
    assert roll["2023-01"].rolling_3m_avg_mm == 31.0
    daily = {(r.year, r.month): r.revenue_3m_daily_avg for r in fm.revenue_rolling_daily_avg(act, b.accounts(spark)).collect()}
    assert daily[(2023, 3)] == pytest.approx(1_000_000.0)


def test_prior_month_gap_gives_null_prior_and_zero_growth(spark):
    act = b.actuals(spark, [(d(2024, 1, 5), "B1", 1, 10), (d(2024, 3, 5), "B1", 1, 30)])
    rows = {r.month: r for r in fm.prior_month_measures(act, b.accounts(spark)).collect()}
    assert rows[3].revenue_pm is None and rows[3].revenue_mom_pct == 0.0
    py = {(r.year, r.month): r for r in fm.prior_year_measures(act, b.accounts(spark)).collect()}
    assert py[(2024, 3)].revenue_py is None and py[(2024, 3)].revenue_yoy_pct == 0.0


def test_opex_overspend_has_negative_variance_and_positive_percent(spark):
    act = b.actuals(spark, [(d(2024, 2, 1), "B1", 16, -110)])
    bud = b.budget(spark, [(2024, 2, "B1", 16, -100)])
    v = fm.variance_measures(act, bud, b.accounts(spark)).collect()[0]
    assert v.opex_variance == Decimal("-10.00")
    assert v.opex_variance_pct == pytest.approx(0.10)
    s = fm.variance_status(act, bud, b.accounts(spark)).collect()[0]
    assert s.opex_status == "▼ Over Budget" and s.year_label == "FY2024"


def test_blank_parts_count_zero_in_subtotals(spark):
    act = b.actuals(spark, [(d(2024, 2, 1), "B1", 1, 100)])
    r = fm.income_statement(act, b.accounts(spark)).collect()[0]
    assert r.net_income == Decimal("100.00") and r.opex is None and r.ebitda == Decimal("100.00")


def test_month_on_one_side_only_is_kept(spark):
    act = b.actuals(spark, [(d(2024, 2, 1), "B1", 1, 100)])
    bud = b.budget(spark, [(2024, 3, "B1", 1, 50)])
    rows = {r.month: r for r in fm.variance_measures(act, bud, b.accounts(spark)).collect()}
    assert rows[2].revenue_variance == Decimal("100.00") and rows[2].revenue_variance_pct == 0.0
    assert rows[3].revenue_variance == Decimal("-50.00") and rows[3].revenue_variance_pct == -1.0


def test_budget_statement_rejects_daily_grain(spark):
    bud = b.budget(spark, [(2024, 3, "B1", 1, 50)])
    with pytest.raises(ValueError):
        fm.budget_statement(bud, b.accounts(spark), by=("txn_date",))


def test_region_revenue_ignores_branch_type(spark):
    br = spark.createDataFrame(
        [("B1", "One", "North", "T", "Urban", 2000), ("B2", "Two", "North", "T", "Rural", 2001)], b.PL_BRANCHES
    )
    act = b.actuals(spark, [(d(2024, 2, 1), "B1", 1, 100), (d(2024, 2, 1), "B2", 1, 50), (d(2024, 2, 1), "B2", 16, -20)])
    rows = {r.branch_type: r for r in fm.branch_measures(act, b.accounts(spark), br).collect()}
    assert rows["Urban"].region_revenue == rows["Rural"].region_revenue == Decimal("150.00")
    assert rows["Rural"].net_income_per_branch == 30.0


def test_year_to_date_resets_each_january(spark):
    act = b.actuals(spark, [(d(2022, 12, 1), "B1", 1, 10), (d(2023, 1, 1), "B1", 1, 5), (d(2023, 3, 1), "B1", 1, 5)])
    ytd = {(r.year, r.month): r.revenue_ytd for r in fm.revenue_ytd(act, b.accounts(spark)).collect()}
    assert ytd[(2022, 12)] == Decimal("10.00") and ytd[(2023, 1)] == Decimal("5.00")
    assert ytd[(2023, 2)] == Decimal("5.00") and ytd[(2023, 12)] == Decimal("10.00") and ytd[(2024, 1)] == 0


def test_driver_budget_reproduces_published_totals(spark):
    from pyspark.sql import functions as F

    from ledgerlens.operators.budget_drivers import driver_based_budget
    from ledgerlens.sources.schemas import PL_ACCOUNTS

    # The standard 40-account chart: ids 1-40 by category and subcategory.
    layout = (
        [("Revenue", "Net Interest Income")] * 4 + [("Revenue", "Fee Income")] * 6 + [("Revenue", "Trading"), ("Revenue", "Other")]
        + [("Provision", "Credit Losses")] * 2 + [("Provision", "Claims")] + [("OpEx", "Personnel")] * 3
        + [("OpEx", "Technology")] * 4 + [("OpEx", "Operations")] * 4 + [("OpEx", "Premises")] * 2
        + [("OpEx", "Marketing")] * 3 + [("OpEx", "Professional Svcs")] * 3 + [("OpEx", "Admin")] * 3
        + [("D&A", "D&A")] * 2 + [("Tax", "Tax")]
    )
    acc = spark.createDataFrame(
        [(i, f"A{i}", f"Account {i}", c, s, 1 if c == "Revenue" else -1) for i, (c, s) in enumerate(layout, start=1)],
        PL_ACCOUNTS,
    )
    # Sixty made-up branches.
    br = spark.createDataFrame([(f"B{i:03d}",) for i in range(1, 61)], "branch_id string")
    out = driver_based_budget(acc, br)
    assert out.count() == 86_400
    t = out.filter("year = 2024").join(acc, "account_id").agg(
        F.sum(F.when(F.col("category") == "Revenue", F.col("budget_amount"))).alias("rev"), F.sum("budget_amount").alias("ni")
    ).collect()[0]
    assert round(float(t.rev) / 1e6, 1) == 360.3
    assert round(float(t.ni) / 1e6, 1) == 143.3


def test_driver_budget_compounds_every_year_and_needs_a_base_for_every_account(spark):
    from ledgerlens.operators.budget_drivers import driver_based_budget

    acc = b.accounts(spark).filter("account_id = 1")
    extra = acc.selectExpr("41 as account_id", *acc.columns[1:])
    bases = spark.createDataFrame([(1, 1000), (41, 10)], "account_id int, base_daily int")
    out = driver_based_budget(acc.union(extra), b.branches(spark), bases, years=range(2022, 2027))
    june = {(r.account_id, r.year): r.budget_amount for r in out.filter("month = 5 and branch_id = 'B1'").collect()}
    # May has factor 1.00: 22 days x 1000, then 7%, and 9% in each later year.
    assert [june[1, y] for y in range(2022, 2027)] == [
        Decimal("22000.00"), Decimal("23540.00"), Decimal("25658.60"), Decimal("27967.87"), Decimal("30484.98"),
    ]
    assert june[41, 2022] == Decimal("220.00")
    with pytest.raises(Exception, match="no daily base for account 41"):
        driver_based_budget(acc.union(extra), b.branches(spark)).collect()


def test_a_month_without_revenue_falls_by_all_of_last_year(spark):
    act = b.actuals(spark, [(d(2023, 4, 1), "B1", 1, 80), (d(2024, 4, 1), "B1", 16, -30)])
    april = [r for r in fm.prior_year_measures(act, b.accounts(spark)).collect() if r.year == 2024][0]
    assert april.revenue is None and april.revenue_yoy == Decimal("-80.00") and april.revenue_yoy_pct == -1.0


def test_category_lines_keep_their_own_category_filter(spark):
    act = b.actuals(
        spark, [(d(2024, 1, 2), "B1", 1, 100), (d(2024, 1, 2), "B1", 16, -30), (d(2024, 1, 2), "B2", 2, 50)]
    )
    acc = b.accounts(spark)
    by_cat = {r.category: r for r in fm.income_statement(act, acc, by=("category",)).collect()}
    # Grouped by category, the revenue line shows all revenue on every row; the total respects the row.
    assert by_cat["OpEx"].revenue == Decimal("150.00") and by_cat["OpEx"].total_actual == Decimal("-30.00")
    assert by_cat["Revenue"].opex == Decimal("-30.00")
    only_opex = fm.income_statement(act, acc, by=(), filters={"category": ["OpEx"]}).collect()
    assert len(only_opex) == 1
    assert only_opex[0].total_actual == Decimal("-30.00") and only_opex[0].revenue == Decimal("150.00")
    # Filters on other columns still apply to every line.
    north = fm.income_statement(act, acc, by=("region",), filters={"branch_id": ["B1"]}, branches=b.branches(spark)).collect()
    assert [(r.region, r.revenue, r.net_income) for r in north] == [("North", Decimal("100.00"), Decimal("70.00"))]


def test_time_intelligence_reads_outside_the_selected_year(spark):
    act = b.actuals(spark, [(d(2023, 4, 1), "B1", 1, 80), (d(2024, 4, 1), "B1", 1, 100), (d(2024, 3, 1), "B1", 1, 50)])
    acc = b.accounts(spark)
    py = fm.prior_year_measures(act, acc, filters={"year": [2024]}).collect()
    april = [r for r in py if r.month == 4][0]
    assert {r.year for r in py} == {2024} and april.revenue_py == Decimal("80.00")
    assert april.revenue_yoy_pct == pytest.approx(0.25)
    pm = sorted((r.year, r.month, r.revenue_pm) for r in fm.prior_month_measures(act, acc, filters={"month": [4]}).collect())
    assert pm == [(2023, 4, None), (2024, 4, Decimal("50.00"))]
    ytd = fm.revenue_ytd(act, acc, filters={"year": [2024], "month": [4]}).collect()
    assert [(r.year, r.month, r.revenue_ytd) for r in ytd] == [(2024, 4, Decimal("150.00"))]
    # A branch filter applies before the windows.
    none = fm.revenue_ytd(act, acc, filters={"branch_id": ["B2"], "year": [2024], "month": [4]}).collect()
    assert none[0].revenue_ytd == 0


def test_branch_measures_and_status_by_other_columns(spark):
    # Amounts made up for the test: two branches of one region, of different types.
    act = b.actuals(spark, [(d(2024, 1, 5), "B1", 1, 100), (d(2024, 1, 5), "B2", 1, 40)])
    types = spark.createDataFrame([("B1", "North", "Urban", "X"), ("B2", "North", "Rural", "Y")], "branch_id string, region string, branch_type string, city string")
    (rural,) = fm.branch_measures(act, b.accounts(spark), types, filters={"branch_type": ["Rural"]}).collect()
    assert (rural.branch_type, rural.region_revenue, rural.branch_count, rural.revenue_per_branch) == ("Rural", 140, 1, 40.0)
    assert {r.city: r.revenue_per_branch for r in fm.branch_measures(act, b.accounts(spark), types, by=["city"]).collect()} == {"X": 100.0, "Y": 40.0}
    bud = b.budget(spark, [(2024, 1, "B1", 1, 100), (2024, 1, "B2", 1, 100)])
    status = {r.branch_id: r.revenue_kpi_color for r in fm.variance_status(act, bud, b.accounts(spark), by=["branch_id"]).collect()}
    assert status == {"B1": 0, "B2": -1}
