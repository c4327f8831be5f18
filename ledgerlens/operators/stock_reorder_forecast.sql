-- Stock positions of the latest day, projected over each supplier's lead time at the demand of the last 90 days.
WITH today AS (SELECT max(snapshot_date) AS as_of FROM sc_stock),
newest AS (SELECT * FROM (SELECT DISTINCT * FROM sc_orders) QUALIFY row_number() OVER (PARTITION BY so_key ORDER BY updated_at DESC) = 1),
demand AS (
    SELECT product_key, warehouse_key, sum(quantity)::BIGINT AS sold
    FROM newest, today
    WHERE quantity >= 1 AND product_key IN (SELECT product_key FROM sc_products)
      AND (supplier_key IS NULL OR supplier_key IN (SELECT supplier_key FROM sc_suppliers))
      AND order_date BETWEEN as_of - 90 AND as_of - 1
    GROUP BY ALL),
positions AS (
    SELECT s.*, coalesce(sold, 0) AS demand_90d, lead_time_days,
           on_hand + on_order - coalesce(sold, 0) * lead_time_days / 90.0 AS projected
    FROM (SELECT DISTINCT sc_stock.* FROM sc_stock, today WHERE snapshot_date = as_of) s
    LEFT JOIN demand USING (product_key, warehouse_key)
    LEFT JOIN sc_suppliers USING (supplier_key))
SELECT product_key, warehouse_key, on_hand, on_order, reorder_point, demand_90d,
       (on_hand::BIGINT * 18000 + greatest(90, demand_90d)) // (2 * greatest(90, demand_90d)) / 100 AS days_of_supply,
       on_hand = 0 AS is_stockout, on_hand < reorder_point AS is_below_reorder, lead_time_days,
       round(projected, 2) AS projected_stock,
       (on_hand + on_order) * 90 - demand_90d * lead_time_days < reorder_point * 90 AS needs_order
FROM positions
