"""Sales-order lines and the stock forecast built on them.

An export holds versions of order lines.  Only a line's latest version counts,
and picking it is one aggregation that combines versions before the shuffle.

Scale notes: products and suppliers are joined on their keys, so the planner
broadcasts them while they are small and splits hot keys beyond that.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions.expr import pct, ratio
from ledgerlens.sources.tables import load_tables

D18, D24 = DecimalType(18, 2), DecimalType(24, 2)
DEMAND_DAYS = 90


def latest_versions(lines: DataFrame) -> DataFrame:
    """The version with the greatest updated_at of every so_key; columns stay as they are."""
    rest = [c for c in lines.columns if c not in ("so_key", "updated_at")]
    newest = lines.groupBy("so_key").agg(F.max(F.struct("updated_at", *rest)).alias("newest"))
    return newest.select("so_key", "newest.*").select(*lines.columns)


def checked_lines(lines: DataFrame, products: DataFrame, suppliers: DataFrame, latest: bool = False) -> DataFrame:
    """Latest line versions with their measures and ``reject_reason``, which is NULL for a valid line.

    Rules in order: a quantity below 1, an unknown product, an unknown
    supplier.  A line without a supplier is valid.  ``latest`` says that
    ``lines`` holds one version of each line already.
    """
    price, cost = F.col("product_price"), F.col("product_cost")
    goods = products.select("product_key", F.col("unit_price").alias("product_price"), F.col("unit_cost").alias("product_cost"), F.lit(True).alias("has_product"))
    known = suppliers.select("supplier_key", F.lit(True).alias("has_supplier"))
    newest = lines if latest else latest_versions(lines)
    value = F.col("unit_price") * F.col("quantity")
    on_time = F.col("delivery_date") <= F.col("promised_date")
    return (
        newest.join(goods, "product_key", "left")
        .join(known, "supplier_key", "left")
        .withColumn("discount_amount", F.round(value * F.col("discount_pct") * F.lit(Decimal("0.01")), 2).cast(D18))
        .withColumn("net_revenue", (value - F.col("discount_amount")).cast(D18))
        .withColumn("cogs", (F.col("unit_cost") * F.col("quantity")).cast(D18))
        .select(
            *newest.columns,
            "discount_amount",
            "net_revenue",
            "cogs",
            (F.col("net_revenue") - F.col("cogs")).cast(D18).alias("gross_profit"),
            (F.col("return_qty") * F.col("unit_price")).cast(D18).alias("return_amount"),
            on_time.alias("is_on_time"),
            (on_time & F.col("is_in_full")).alias("is_otif"),
            pct(price - cost, price, 2).cast(D18).alias("product_margin_pct"),
            F.when(F.col("quantity") < 1, "quantity below 1")
            .when(F.col("has_product").isNull(), "unknown product")
            .when(F.col("supplier_key").isNotNull() & F.col("has_supplier").isNull(), "unknown supplier")
            .alias("reject_reason"),
        )
    )


def valid_lines(checked: DataFrame) -> DataFrame:
    return checked.where("reject_reason is null").drop("reject_reason")


def stock_reorder_forecast(stock: DataFrame, lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every stock position of the latest day, projected to the day its supplier could deliver.

    ``lines`` are valid order lines; those of the 90 days before the latest
    stock day give the daily demand.  All figures are kept as whole numbers
    (90 times their value) until they are rounded.
    """
    as_of = F.lit(stock.agg(F.max("snapshot_date")).first()[0]).cast("date")
    demand = (
        lines.where(F.col("order_date").between(F.date_sub(as_of, DEMAND_DAYS), F.date_sub(as_of, 1)))
        .groupBy("product_key", "warehouse_key")
        .agg(F.sum("quantity").alias("demand"))
    )
    rows = (
        stock.where(F.col("snapshot_date") == as_of)
        .distinct()
        .join(demand, ["product_key", "warehouse_key"], "left")
        .join(suppliers.select("supplier_key", "lead_time_days"), "supplier_key", "left")
        .withColumn("demand_90d", F.coalesce("demand", F.lit(0)).cast("long"))
    )
    on_hand, days = F.col("on_hand").cast("long"), F.lit(DEMAND_DAYS)
    projected = (on_hand + F.col("on_order")) * days - F.col("demand_90d") * F.col("lead_time_days")
    return rows.select(
        "product_key",
        "warehouse_key",
        "on_hand",
        "on_order",
        "reorder_point",
        "demand_90d",
        ratio(on_hand, F.greatest(days, "demand_90d"), 2, DEMAND_DAYS).cast(D18).alias("days_of_supply"),
        (on_hand == 0).alias("is_stockout"),
        (on_hand < F.col("reorder_point")).alias("is_below_reorder"),
        "lead_time_days",
        ratio(projected, days, 2).cast(D18).alias("projected_stock"),
        (projected < F.col("reorder_point") * days).alias("needs_order"),
    )


def stock_reorder_forecast_job(spark, root):
    stock, lines, products, suppliers = load_tables(spark, root, "sc_stock", "sc_orders", "sc_products", "sc_suppliers")
    return stock_reorder_forecast(stock, valid_lines(checked_lines(lines, products, suppliers)), suppliers)


def stock_allocation(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Promise stock to open order lines, first come first served: from stock on hand, from incoming goods, or short.

    ``lines`` are valid order lines.  Laid end to end in order of their dates,
    the quantities of one product and warehouse take up consecutive units of
    its supply, so what a line gets is where its stretch overlaps the stock on
    hand and then the goods on order.  Running totals go by day first and by
    line within a day, so a product with very many orders is spread over tasks.
    """
    as_of = F.lit(stock.agg(F.max("snapshot_date")).first()[0]).cast("date")
    place = ["product_key", "warehouse_key"]
    units = lambda c: F.greatest(F.col(c), F.lit(0)).cast("long")
    supply = stock.where(F.col("snapshot_date") == as_of).select(*place, units("on_hand").alias("on_hand"), units("on_order").alias("on_order")).distinct()
    used = lines.where(F.col("delivery_date") >= as_of).groupBy(*place).agg(F.sum("quantity").alias("used"))
    open_lines = lines.where("delivery_date is null").select("so_key", *place, "order_date", "quantity")

    days = open_lines.groupBy(*place, "order_date").agg(F.sum("quantity").alias("wanted"))
    days = days.join(used, place, "left").join(supply, place, "left").na.fill(0, ["used", "on_hand", "on_order"])
    earlier = F.sum("wanted").over(Window.partitionBy(*place).orderBy("order_date")) - F.col("wanted")
    days = days.select(*place, "order_date", (F.col("used") + earlier).alias("from_unit"), "on_hand", "on_order")

    within_day = F.sum("quantity").over(Window.partitionBy(*place, "order_date").orderBy("so_key"))
    rows = open_lines.withColumn("upto", within_day).join(days, [*place, "order_date"])
    end = F.col("from_unit") + F.col("upto")
    start, supplied = end - F.col("quantity"), F.col("on_hand") + F.col("on_order")
    overlap = lambda low, high: F.greatest(F.least(end, high) - F.greatest(start, low), F.lit(0)).cast("int")
    on_hand, on_order = overlap(F.lit(0), F.col("on_hand")), overlap(F.col("on_hand"), supplied)
    return rows.select(
        "so_key",
        *place,
        "order_date",
        "quantity",
        on_hand.alias("from_on_hand"),
        on_order.alias("from_on_order"),
        (F.col("quantity") - on_hand - on_order).cast("int").alias("short"),
    )


def stock_allocation_job(spark, root):
    stock, lines, products, suppliers = load_tables(spark, root, "sc_stock", "sc_orders", "sc_products", "sc_suppliers")
    return stock_allocation(valid_lines(checked_lines(lines, products, suppliers)), stock)


def gross_profit_bridge(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's gross profit against the same quarter a year earlier, explained by volume, price, cost and assortment.

    ``lines`` are valid order lines.  They are summed per product and quarter,
    and every sum counts twice: as the present of its quarter and as the past
    of the quarter a year later.  Quotients keep 13 decimals and are rounded
    once, after summing.
    """
    quarter = (F.year("order_date") * 4 + F.quarter("order_date") - 1).alias("q")
    sold = lines.groupBy("product_key", quarter).agg(F.sum("quantity").cast("decimal(10,0)").alias("n"), *(F.sum(c).cast(D24).alias(c) for c in ("net_revenue", "cogs")))
    first, last = lines.agg(F.min("order_date"), F.max("order_date")).first()
    compared = F.col("q").between(*((F.year(day) * 4 + F.quarter(day) - 1 + later) for day, later in ((F.lit(first).cast("date"), 4), (F.lit(last).cast("date"), 0))))
    measures = ("n", "net_revenue", "cogs")
    both = sold.select("product_key", "q", *(F.col(c).alias(f"{c}_now") for c in measures)).unionByName(
        sold.select("product_key", (F.col("q") + 4).alias("q"), *(F.col(c).alias(f"{c}_then") for c in measures)), allowMissingColumns=True
    )
    pairs = both.groupBy("product_key", "q").agg(*(F.max(f"{c}_{t}").alias(f"{c}_{t}") for c in measures for t in ("now", "then")))
    pairs = pairs.where(compared).join(products.select("product_key", "category"), "product_key")

    n_now, n_then = F.col("n_now"), F.col("n_then")
    # What today's units would have brought and cost a year earlier.
    revenue, cost = ((F.col(f"{c}_then") * n_now).cast("decimal(24,2)") / n_then for c in ("net_revenue", "cogs"))
    profit_now, profit_then = (F.col(f"net_revenue_{t}") - F.col(f"cogs_{t}") for t in ("now", "then"))
    total = lambda value: F.round(F.coalesce(F.sum(value), F.lit(0)), 2).cast(D24)
    return pairs.groupBy("q", "category").agg(
        total(profit_then).alias("gross_profit_then"),
        total(revenue - cost - profit_then).alias("volume_effect"),
        total(F.col("net_revenue_now") - revenue).alias("price_effect"),
        total(cost - F.col("cogs_now")).alias("cost_effect"),
        total(F.when(n_then.isNull(), profit_now)).alias("new_products"),
        total(F.when(n_now.isNull(), -profit_then)).alias("dropped_products"),
        total(profit_now).alias("gross_profit_now"),
    ).select(F.format_string("%04d-Q%d", F.floor(F.col("q") / 4), F.col("q") % 4 + 1).alias("quarter"), "category", *(
        "gross_profit_then", "volume_effect", "price_effect", "cost_effect", "new_products", "dropped_products", "gross_profit_now",
    ))


def gross_profit_bridge_job(spark, root):
    lines, products, suppliers = load_tables(spark, root, "sc_orders", "sc_products", "sc_suppliers")
    return gross_profit_bridge(valid_lines(checked_lines(lines, products, suppliers)), products)
