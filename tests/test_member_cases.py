"""Hand-computed membership cases: flags, churn trend, reasons, milestones, risk and measures."""

from __future__ import annotations

import datetime as dt

import pytest

import builders as b
from ledgerlens.operators import membership as ms


def m(mid, **kw):
    base = {
        "member_id": mid, "membership_plan": "Standard", "home_location": "Riverside", "state": "VIC",
        "service_type": "Gym", "signup_date": dt.date(2024, 1, 1), "is_churned": "No", "tenure_months": 3,
    }
    base.update(kw)
    return base


def test_flags_ids_and_repeats(spark):
    rows = [
        m(" M1 ", full_name="  Ann  ", is_churned=" YES "),
        m(" M1 ", full_name="  Ann  ", is_churned=" YES "),  # exact repeat
        m("   ", is_churned="Yes"),  # blank id
        m(None),  # no id
        m("M2", is_churned="no", monthly_fee=10.0, tenure_months=30, has_personal_trainer="yes"),
    ]
    out = {r.member_id: r for r in ms.conform_members(b.members(spark, rows)).collect()}
    assert set(out) == {"M1", "M2"}
    assert out["M1"].is_churned and out["M1"].status == "Churned" and out["M1"].full_name == "Ann"
    assert out["M2"].tenure_bucket == "24+ months" and out["M2"].revenue == 300.0 and out["M2"].has_personal_trainer


def test_churn_trend_counts_everyone_signed_up_by_that_day(spark):
    rows = [
        m("A", signup_date=dt.date(2024, 1, 1), is_churned="Yes", churn_date=dt.date(2024, 1, 10)),
        m("B", signup_date=dt.date(2024, 1, 2), is_churned="Yes", churn_date=dt.date(2024, 1, 25)),
        m("C", signup_date=dt.date(2024, 1, 20)),
    ]
    out = {r.churn_date.day: r.churn_rate_pct for r in ms.member_churn_trend(b.members(spark, rows)).collect()}
    assert out == {10: 50.0, 25: 33.33}


def test_unstated_reasons_stay_in_the_denominator(spark):
    reasons = [None, "Unknown", "Price", "Price"]
    rows = [m(f"M{i}", is_churned="Yes", churn_reason=r) for i, r in enumerate(reasons)]
    out = {r.churn_reason: r.pct_of_churned for r in ms.member_churn_reasons(b.members(spark, rows)).collect()}
    assert out == {"Price": 50.0, "Unknown": 25.0}


def test_active_members_count_as_retained_at_unreached_milestones(spark):
    rows = [m("A", tenure_months=1), m("B", is_churned="Yes", tenure_months=3)]
    out = {r.milestone_band: r.retention_pct for r in ms.milestone_retention(b.members(spark, rows)).collect()}
    assert out["Month 0"] == 100.0 and out["Month 3"] == 100.0 and out["Month 6"] == 50.0


def test_low_visits_alone_do_not_make_the_watchlist(spark):
    low = m("A", last_visit_days_ago=30, satisfaction_score=3, nps_score=0, payment_failures=1, avg_monthly_visits=2)
    high = m("B", last_visit_days_ago=40, satisfaction_score=1, nps_score=-1, payment_failures=2, avg_monthly_visits=0)
    sheet = b.members(spark, [low, high])
    scores = {r.member_id: (r.risk_score, r.risk_tier) for r in ms.member_risk_score(sheet).collect()}
    assert scores == {"A": (1, "Low Risk"), "B": (10, "High Risk")}
    assert [r.member_id for r in ms.member_watchlist(sheet).collect()] == ["B"]


def test_visit_bands_put_missing_visits_last(spark):
    rows = [m("A", avg_monthly_visits=0), m("B", avg_monthly_visits=4), m("C", avg_monthly_visits=None)]
    out = {r.visit_band: r.total for r in ms.churn_by_visit_band(b.members(spark, rows)).collect()}
    assert out == {"0 visits": 1, "1-4 visits": 1, "13+ visits": 1}
