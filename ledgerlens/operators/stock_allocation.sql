-- Open order lines with the stock promised to them, first come first served.
WITH newest AS (SELECT * FROM (SELECT DISTINCT * FROM sc_orders) QUALIFY row_number() OVER (PARTITION BY so_key ORDER BY updated_at DESC) = 1),
o AS (SELECT * FROM newest WHERE quantity >= 1 AND product_key IN (SELECT product_key FROM sc_products)
      AND (supplier_key IS NULL OR supplier_key IN (SELECT supplier_key FROM sc_suppliers))),
d AS (SELECT max(snapshot_date) AS as_of FROM sc_stock),
s AS (SELECT DISTINCT product_key, warehouse_key, greatest(on_hand, 0) AS h, greatest(on_order, 0) AS i FROM sc_stock JOIN d ON snapshot_date = as_of),
u AS (SELECT product_key, warehouse_key, sum(quantity) AS used FROM o JOIN d ON delivery_date >= as_of GROUP BY ALL),
r AS (SELECT o.*, coalesce(h, 0) AS h, coalesce(i, 0) AS i,
             coalesce(used, 0) + sum(quantity) OVER (PARTITION BY o.product_key, o.warehouse_key ORDER BY order_date, so_key) AS upto
      FROM o LEFT JOIN s USING (product_key, warehouse_key) LEFT JOIN u USING (product_key, warehouse_key) WHERE delivery_date IS NULL),
a AS (SELECT *, greatest(least(upto, h) - (upto - quantity), 0) AS from_on_hand, greatest(least(upto, h + i) - greatest(upto - quantity, h), 0) AS from_on_order FROM r)
SELECT so_key, product_key, warehouse_key, order_date, quantity, from_on_hand, from_on_order, quantity - from_on_hand - from_on_order AS short FROM a
