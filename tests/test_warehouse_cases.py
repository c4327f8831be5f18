"""Hand-computed subscription, ledger and supply cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import builders as b
from ledgerlens.operators import ledger, reports, subscriptions


def sub(key, **kw):
    base = {
        "subscription_key": key, "customer_key": key, "plan_key": 1, "segment_key": 1, "start_date_key": 20240115,
        "status": "Active", "mrr": Decimal("10.00"), "contract_months": 12, "is_churned": False, "is_trial": False,
    }
    base.update(kw)
    return base


def test_churn_reason_null_and_unknown_are_two_rows(spark):
    reasons = [None, "Unknown", "Price", "Price"]
    subs = b.subscriptions(spark, [sub(i, is_churned=True, churn_reason=r) for i, r in enumerate(reasons)])
    out = sorted((r.churn_reason, float(r.pct_of_total)) for r in subscriptions.churn_by_reason(subs).collect())
    assert out == [("Price", 50.0), ("Unknown", 25.0), ("Unknown", 25.0)]


def test_snapshot_expansion_flags_churn_from_the_churn_month(spark):
    subs = b.subscriptions(spark, [sub(1, is_churned=True, churn_date_key=20240320, status="Churned")])
    rows = {r.months_since_start: r for r in subscriptions.expand_monthly_snapshots(subs).collect()}
    assert len(rows) == 18  # January 2024 to June 2025
    assert not rows[1].is_churned and rows[2].is_churned and rows[2].snapshot_date == dt.date(2024, 3, 1)
    assert rows[3].cumulative_spend == Decimal("40.00")


def test_contract_end_for_churned_rows_only(spark):
    subs = b.subscriptions(spark, [sub(1, is_churned=True, contract_months=1), sub(2)])
    out = {r.subscription_key: r for r in subscriptions.subscription_lifecycle(subs).collect()}
    assert out[1].contract_end_date_key == 20240214 and out[1].status == "Churned"
    assert out[2].contract_end_date_key is None


def snap(key, cust, month_key, churned, offset, cohort=20240101, usage="50.00"):
    return {
        "snapshot_key": key, "customer_key": cust, "plan_key": 1, "segment_key": 1, "snapshot_date_key": month_key,
        "cohort_date_key": cohort, "status": "Churned" if churned else "Active", "mrr": Decimal("10.00"),
        "cumulative_spend": Decimal("10.00"), "support_tickets": 0, "logins_last_30d": 10,
        "feature_usage_score": None if usage is None else Decimal(usage), "is_churned": churned,
        "months_since_start": offset,
    }


def test_retention_and_latest_month_ignore_churned_rows(spark):
    rows = [
        snap(1, 1, 20240101, False, 0), snap(2, 2, 20240101, False, 0),
        snap(3, 1, 20240201, False, 1), snap(4, 2, 20240201, True, 1),
        snap(4, 2, 20240201, True, 1),  # an exact repeat counts once
        snap(5, 2, 20240301, True, 2),  # the latest month holds only churned rows
    ]
    s = b.snapshots(spark, rows)
    ret = {r.months_since_start: float(r.retention_pct) for r in subscriptions.cohort_retention(s).collect()}
    assert ret == {0: 100.0, 1: 50.0}
    summary = subscriptions.mrr_summary(s).collect()[0]
    assert summary.active_customers == 1 and summary.total_mrr == Decimal("10.00")
    assert summary.total_arr == Decimal("120.00")


def test_at_risk_orders_missing_usage_last(spark):
    rows = [snap(1, 1, 20240101, False, 0, usage=None), snap(2, 2, 20240101, False, 0, usage="15.00"),
            snap(3, 3, 20240101, False, 0, usage="70.00")]
    from ledgerlens.sources.schemas import SAAS_PLANS, SAAS_SEGMENTS

    plans = spark.createDataFrame([(1, "P1", "Starter", "Monthly", Decimal("29.00"), "Basic")], SAAS_PLANS)
    segs = spark.createDataFrame([(1, "S1", "Small Business", "Retail", "1-10")], SAAS_SEGMENTS)
    top = subscriptions.at_risk_customers(b.snapshots(spark, rows), plans, segs, n=2)
    out = sorted((r.customer_key, r.risk_level) for r in top.collect())
    # Usage 15 with 10 logins is Medium; the customer without a usage score sorts last and is cut.
    assert out == [(2, "Medium"), (3, "Low")]


GL_ACC = [
    (1, "4000", "Subscriptions", "Revenue", "Revenue", "Recurring Revenue", False, 10),
    (8, "6000", "Payroll", "OpEx", "Operating Expenses", "People Costs", True, 80),
    (9, "6050", "Payroll taxes", "OpEx", "Operating Expenses", "People Costs", True, 80),
]


def test_accounts_sharing_a_line_compare_with_the_joint_budget(spark):
    acc = b.gl_accounts(spark, GL_ACC)
    # Two payroll accounts on one line and display order: actual 100 + 50 against budgets 90 + 60.
    acc2 = b.gl_accounts(spark, [GL_ACC[1], (9, "6050", "Payroll taxes", "OpEx", "Operating Expenses", "People Costs", True, 81)])
    gl = b.gl_entries(spark, [(1, 8, 100, "Actual", "FY2025-Q1"), (2, 9, 50, "Actual", "FY2025-Q1"),
                              (3, 8, 90, "Budget", "FY2025-Q1"), (4, 9, 60, "Budget", "FY2025-Q1")])
    rows = {r.display_order: r for r in ledger.gl_pl_summary(gl, acc2).collect()}
    assert rows[80].budget_signed == rows[81].budget_signed == Decimal("-150.00")
    assert (rows[80].variance, rows[81].variance) == (Decimal("50.00"), Decimal("100.00"))
    per = {r.display_order: r.variance for r in ledger.gl_pl_summary(gl, acc2, by_account=True).collect()}
    assert per == {80: Decimal("-10.00"), 81: Decimal("10.00")}
    no_budget = ledger.gl_pl_summary(b.gl_entries(spark, [(1, 1, 100, "Actual", "FY2025-Q1")]), acc).collect()[0]
    assert no_budget.budget_signed is None and no_budget.variance == Decimal("100.00") and no_budget.variance_pct is None
    flags = {r.display_order: r.flag for r in reports.latest_pl_flags(ledger.gl_pl_summary(gl, acc2)).collect()}
    assert flags == {80: "Favorable", 81: "Favorable"}


def test_kpis_null_when_a_type_is_missing(spark):
    acc = b.gl_accounts(spark, GL_ACC)
    gl = b.gl_entries(spark, [(1, 1, 100, "Actual", "FY2025-Q1"), (2, 8, 30, "Actual", "FY2025-Q2"), (3, 1, 80, "Actual", "FY2025-Q2")])
    r = ledger.gl_kpi_summary(gl, acc).collect()[0]
    assert r.fiscal_period == "FY2025-Q2" and r.revenue == Decimal("80.00")
    assert r.cogs is None and r.gross_profit is None and r.ebitda is None


def test_recent_category_grid_fills_gaps(spark):
    rev = spark.createDataFrame(
        [("A", "2024-01", Decimal("1.00")), ("B", "2024-02", Decimal("2.00")), ("A", "2023-12", Decimal("5.00"))],
        "category string, year_month string, revenue decimal(28,2)",
    )
    out = {(r.year_month, r.category): r.revenue for r in reports.recent_category_revenue(rev, n=2).collect()}
    assert out == {("2024-01", "A"): Decimal("1.00"), ("2024-01", "B"): Decimal("0.00"),
                   ("2024-02", "A"): Decimal("0.00"), ("2024-02", "B"): Decimal("2.00")}


def test_scorecard_bands(spark):
    otif = spark.createDataFrame([("S1", 9, 10), ("S2", 8, 10), ("S3", 1, 10)], "supplier_name string, otif_count long, total_orders long")
    out = {r.supplier_name: (r.otif_pct, r.band) for r in reports.supplier_otif_scorecard(otif).collect()}
    assert out == {"S1": (90.0, "green"), "S2": (80.0, "orange"), "S3": (10.0, "red")}


def test_kpis_are_one_row_without_actuals(spark):
    acc = b.gl_accounts(spark, GL_ACC)
    gl = b.gl_entries(spark, [(1, 1, 100, "Budget", "FY2025-Q1")])
    rows = ledger.gl_kpi_summary(gl, acc).collect()
    assert len(rows) == 1 and rows[0].fiscal_period is None and rows[0].revenue is None


def test_detail_rows_use_the_scorecard_bands(spark):
    otif = spark.createDataFrame([("S1", "A", Decimal("90.00")), ("S1", "B", Decimal("79.99"))], "supplier_name string, product_category string, otif_rate_pct decimal(18,2)")
    assert [r.band for r in reports.otif_detail_bands(otif).orderBy("product_category").collect()] == ["green", "red"]


def test_kpi_status_thresholds_and_latest_tier(spark):
    churn = spark.createDataFrame(
        [(2025, 5, "2025-05", "Premium", Decimal("40.00")), (2025, 6, "2025-06", "Basic", Decimal("10.00")),
         (2025, 6, "2025-06", "Mid", Decimal("16.00"))],
        "year int, month_num int, year_month string, tier string, churn_rate_pct decimal(18,2)",
    )
    gl = spark.createDataFrame([("FY2026-Q1", Decimal("45.0"), Decimal("10.0"))], "fiscal_period string, gp_margin_pct decimal(28,1), ebitda_margin_pct decimal(28,1)")
    sup = spark.createDataFrame([(Decimal("95.00"), None)], "otif_rate_pct decimal(18,2), return_rate_pct double")
    out = {r.kpi: (r.kpi_detail, r.value, r.status) for r in reports.kpi_status(churn, gl, sup).collect()}
    assert out["latest_churn_rate"] == ("Mid", 16.0, "red")
    assert (out["gp_margin"][2], out["ebitda_margin"][2]) == ("green", "orange")  # each by its own value
    assert (out["otif_rate"][2], out["return_rate"][1:]) == ("green", (None, "red"))  # a missing return rate is not green
    none = {r.kpi: (r.value, r.status) for r in reports.kpi_status(churn.limit(0), gl.limit(0), sup.limit(0)).collect()}
    assert none == {"latest_churn_rate": (None, "red"), "gp_margin": (None, "orange"), "ebitda_margin": (None, "orange"),
                    "otif_rate": (None, "red"), "return_rate": (None, "red")}
