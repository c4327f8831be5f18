"""The churn model: how well it ranks, and that no member's own outcome reaches their score."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.churn_model import member_churn_model
from ledgerlens.sources.tables import load_table


@pytest.fixture(scope="module")
def sheet(spark, sf001):
    return load_table(spark, sf001, "member_sheet")


@pytest.fixture(scope="module")
def scores(sheet):
    return member_churn_model(sheet).toPandas().set_index("member_id")


def test_churned_members_rank_higher(scores, sheet):
    ids = sheet.select(F.trim("member_id")).where("trim(member_id) <> ''").distinct().count()
    assert len(scores) == ids and scores.index.is_unique and scores["churn_probability"].between(0, 1).all()
    ranks, churned = scores["churn_probability"].rank(), scores["churned"]
    pairs = churned.sum() * (~churned).sum()
    assert (ranks[churned].sum() - churned.sum() * (churned.sum() + 1) / 2) / pairs > 0.68
    assert abs(scores["churn_probability"].mean() - churned.mean()) < 0.05


def test_a_members_own_outcome_leaves_their_score(scores, sheet):
    member = scores.index[scores["churned"]][0]
    own = F.trim("member_id") == member
    other = sheet.withColumn("is_churned", F.when(own, "No").otherwise(F.col("is_churned")))
    for column, kind in (("churn_date", "date"), ("churn_reason", "string"), ("tenure_months", "int"), ("total_revenue", "double"), ("last_visit_days_ago", "int")):
        other = other.withColumn(column, F.when(own, F.lit(None).cast(kind)).otherwise(F.col(column)))
    changed = member_churn_model(other).toPandas().set_index("member_id")
    assert not changed["churned"][member]
    assert changed["churn_probability"][member] == pytest.approx(scores["churn_probability"][member], abs=1e-7)


def test_few_members_are_scored_too(sheet):
    few = sheet.where("trim(member_id) <> ''").limit(3)
    empty = few.select(*(F.lit(None).cast(f.dataType).alias(f.name) if f.name not in ("member_id", "is_churned") else F.col(f.name) for f in sheet.schema))
    assert member_churn_model(empty).where("churn_probability between 0 and 1").count() == few.select("member_id").distinct().count()
    assert member_churn_model(sheet.limit(0)).count() == 0
