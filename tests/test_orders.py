"""Hand-computed cases for sales orders, the stock forecast, MRR movements and restated months."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import builders as b
from ledgerlens.operators import orders, pnl, subscriptions
from ledgerlens.plans import loads
from ledgerlens.sources.parted_table import read_parts
from pyspark.sql import functions as F

LINE = (
    "so_key long, updated_at timestamp, product_key long, supplier_key long, warehouse_key long, order_date date, promised_date date, "
    "delivery_date date, quantity int, unit_price decimal(12,2), unit_cost decimal(12,2), discount_pct decimal(5,2), is_in_full boolean, return_qty int"
)
MAY = dt.date(2024, 5, 1)


def lines(spark, *rows):
    """rows: (so_key, day of the update, quantity[, product[, supplier[, delivered]]])."""
    full = []
    for key, day, quantity, *more in rows:
        product, supplier, delivered = (*more, *(1, 1, MAY)[len(more) :])
        money = Decimal("9.99"), Decimal("4.00"), Decimal("12.50")
        full.append((key, dt.datetime(2024, 6, day), product, supplier, 1, MAY, MAY, delivered, quantity, *money, False, 1))
    return spark.createDataFrame(full, LINE)


def products(spark):
    return spark.createDataFrame([(1, Decimal("8.00"), Decimal("3.00"))], "product_key long, unit_price decimal(12,2), unit_cost decimal(12,2)")


def suppliers(spark):
    return spark.createDataFrame([(1, 20)], "supplier_key long, lead_time_days int")


def test_order_measures(spark):
    row = orders.checked_lines(lines(spark, (1, 1, 3, 1, None, None)), products(spark), suppliers(spark)).first()
    assert row.reject_reason is None and row.is_on_time is None and row.is_otif is False
    money = row.discount_amount, row.net_revenue, row.cogs, row.gross_profit, row.return_amount, row.product_margin_pct
    assert money == tuple(map(Decimal, ("3.75", "26.22", "12.00", "14.22", "9.99", "62.50")))


def test_later_versions_replace_loaded_lines_in_any_order(spark, tmp_path):
    target, known = str(tmp_path / "orders"), (products(spark), suppliers(spark))
    first = lines(spark, (1, 2, 5), (2, 1, 5), (3, 1, 5), (3, 1, 5), (4, 1, 5, 99), (5, 1, 5, 1, 99))
    second = lines(spark, (1, 1, 7), (2, 2, 7), (3, 2, 0))
    for export in (first, second, first):
        valid = loads.load_orders(export, *known, target)
    assert sorted((r.so_key, r.quantity) for r in valid.collect()) == [(1, 5), (2, 7)]
    rejected = {r.so_key: r.reject_reason for r in spark.read.parquet(f"{target}/rejected").collect()}
    assert rejected == {3: "quantity below 1", 4: "unknown product", 5: "unknown supplier"}
    assert read_parts(spark, f"{target}/orders", first.schema).count() == 5  # replaced versions are gone


def test_a_rejected_line_returns_once_its_product_is_known(spark, tmp_path):
    target, export = str(tmp_path / "orders"), lines(spark, (1, 1, 5), (2, 1, 5, 2))
    assert [r.so_key for r in loads.load_orders(export, products(spark), suppliers(spark), target).collect()] == [1]
    more = products(spark).union(products(spark).withColumn("product_key", F.lit(2)))
    assert sorted(r.so_key for r in loads.load_orders(export, more, suppliers(spark), target).collect()) == [1, 2]
    assert spark.read.parquet(f"{target}/rejected").count() == 0


def test_stock_is_projected_over_the_lead_time(spark):
    day = dt.date(2024, 5, 31)
    schema = "product_key long, warehouse_key long, snapshot_date date, supplier_key long, on_hand int, on_order int, reorder_point int"
    rows = [(1, 1, day, 1, 50, 0, 30), (1, 1, day, 1, 50, 0, 30), (2, 1, day, 9, 0, 5, 1), (3, 1, MAY, 1, 1, 1, 1)]
    out = orders.stock_reorder_forecast(spark.createDataFrame(rows, schema), lines(spark, (1, 1, 90)), suppliers(spark))
    one, two = sorted(out.collect(), key=lambda r: r.product_key)
    assert (one.demand_90d, one.days_of_supply, one.projected_stock, one.needs_order) == (90, 50, 30, False)
    assert (two.is_stockout, two.is_below_reorder, two.lead_time_days, two.projected_stock, two.needs_order) == (True, True, None, None, None)


def test_stock_forecast_of_an_empty_table(spark):
    schema = "product_key long, warehouse_key long, snapshot_date date, supplier_key long, on_hand int, on_order int, reorder_point int"
    assert orders.stock_reorder_forecast(spark.createDataFrame([], schema), lines(spark, (1, 1, 9)), suppliers(spark)).count() == 0


def test_mrr_movements_fill_quiet_months(spark):
    def sub(key, customer, start, mrr, churn=None, churned=None):
        return {
            "subscription_key": key, "customer_key": customer, "plan_key": 1, "segment_key": 1, "start_date_key": start, "status": "", "mrr": Decimal(mrr),
            "contract_months": 1, "is_churned": churned or churn is not None, "is_trial": False, "churn_date_key": churn,
        }

    subs = b.subscriptions(spark, [sub(1, 1, 20231231, 30, 20240430), sub(2, 1, 20240401, 20), sub(3, 2, 20231201, 10), sub(4, 3, 20200101, 99, churned=True)])
    out = [tuple(None if v is None else str(v) for v in r) for r in subscriptions.mrr_movements(subs).orderBy("year_month").collect()]
    assert out == [
        ("2023-12", "0.00", "40.00", "0.00", "0.00", "40.00", None),
        ("2024-01", "40.00", "0.00", "0.00", "0.00", "40.00", "0.00"),
        ("2024-02", "40.00", "0.00", "0.00", "0.00", "40.00", "0.00"),
        ("2024-03", "40.00", "0.00", "0.00", "0.00", "40.00", "0.00"),
        ("2024-04", "40.00", "0.00", "20.00", "30.00", "30.00", "75.00"),
    ]


def test_restatement_counts_late_postings(spark):
    day, late = dt.date(2024, 1, 5), dt.datetime(2024, 3, 1, 12)
    rows = [(day, "B1", 1, 100), (day, "B1", 1, 100), (day, "B2", 2, 60, "late.csv", late), (day, "B1", 1, -80, "late.csv", late), (day, None, 1, 5)]
    out = pnl.pl_restatement(b.actuals(spark, rows), b.accounts(spark)).orderBy("loaded_month").collect()
    got = [(r.posting_month, r.category, r.loaded_month, r.postings, float(r.added_amount), float(r.amount_to_date), float(r.known_pct)) for r in out]
    assert got == [("2024-01", "Revenue", "2024-01", 1, 100, 100, 125), ("2024-01", "Revenue", "2024-03", 2, -20, 80, 100)]
