-- The latest version of every valid sales-order line, with its measures.
WITH newest AS (SELECT * FROM (SELECT DISTINCT * FROM sc_orders) QUALIFY row_number() OVER (PARTITION BY so_key ORDER BY updated_at DESC) = 1),
valued AS (
    SELECT o.*, round(o.unit_price * quantity * discount_pct * 0.01, 2) AS discount_amount,
           p.unit_price AS price, p.unit_cost AS cost, delivery_date <= promised_date AS is_on_time
    FROM newest o JOIN sc_products p USING (product_key)
    WHERE quantity >= 1 AND (supplier_key IS NULL OR supplier_key IN (SELECT supplier_key FROM sc_suppliers)))
SELECT so_key, updated_at, product_key, supplier_key, warehouse_key, order_date, promised_date, delivery_date,
       quantity, unit_price, unit_cost, discount_pct, is_in_full, return_qty, discount_amount,
       unit_price * quantity - discount_amount AS net_revenue, unit_cost * quantity AS cogs,
       unit_price * quantity - discount_amount - unit_cost * quantity AS gross_profit,
       return_qty * unit_price AS return_amount, is_on_time, is_on_time AND is_in_full AS is_otif,
       round(100 * (price - cost) / nullif(price, 0), 2) AS product_margin_pct
FROM valued
