"""Rounding and ratio helpers agree with exact decimal arithmetic on random inputs."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.expr import blank_add, div0, millions, pct, ratio

money = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2, allow_nan=False)
rows = st.lists(st.tuples(money, money), min_size=1, max_size=200)


def half_up(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_pct_and_millions_round_half_away_from_zero(spark, data):
    df = spark.createDataFrame(data, "a decimal(14,2), b decimal(14,2)")
    out = df.select(
        "a", "b", pct("a", "b", 1).alias("p"), millions("a", 2).alias("m"), F.bround("a", 0).alias("even"),
        F.col("a").cast("bigint").alias("trunc"), div0("a", "b").alias("d"),
    ).collect()
    for r in out:
        if r.b == 0:
            assert r.p is None and r.d == 0.0
        else:
            assert r.p == half_up(Decimal(100) * r.a / r.b, 1)
        assert Decimal(str(r.m)) == half_up(r.a / Decimal(1_000_000), 2)
        assert r.even == r.a.quantize(Decimal(1), rounding=ROUND_HALF_EVEN)
        assert r.trunc == int(r.a)


def test_blank_add_is_null_only_when_every_part_is(spark):
    df = spark.createDataFrame([(None, None), (1, None), (None, 2), (3, 4)], "x int, y int")
    assert [r.s for r in df.select(blank_add("x", "y").alias("s")).collect()] == [None, 1, 2, 7]


def test_quotients_are_rounded_only_once(spark):
    one = spark.range(1)

    def value(column):
        return one.select(column.alias("v")).first().v

    def money(x):
        return F.lit(Decimal(x)).cast("decimal(24,2)")

    assert value(millions(money("1004999.99"), 2)) == 1.00
    assert value(millions(money("-1004999.99"), 2)) == -1.00
    assert value(millions(money("1005000.00"), 2)) == 1.01
    assert value(millions(money("1049999.90"), 1)) == 1.0
    assert value(ratio(money("1000499.60"), F.lit(1_000_000), 3)) == Decimal("1.000")
    assert value(pct(F.lit(1), F.lit(20_001), 2)) == Decimal("0.00")
    assert value(pct(F.lit(1), F.lit(20_000), 2)) == Decimal("0.01")
    assert value(pct(F.lit(-1), F.lit(20_000), 2)) == Decimal("-0.01")
    assert value(pct(F.lit(100), F.lit(200_001), 1)) == Decimal("0.0")
    assert value(pct(F.lit(5), F.lit(0), 1)) is None and value(pct(F.lit(None).cast("int"), F.lit(3), 1)) is None
