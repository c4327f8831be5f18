-- Each category's gross profit against the same quarter a year earlier, and what explains the change.
WITH newest AS (SELECT * FROM (SELECT DISTINCT * FROM sc_orders) QUALIFY row_number() OVER (PARTITION BY so_key ORDER BY updated_at DESC) = 1),
o AS (SELECT * FROM newest WHERE quantity >= 1 AND product_key IN (SELECT product_key FROM sc_products)
      AND (supplier_key IS NULL OR supplier_key IN (SELECT supplier_key FROM sc_suppliers))),
p AS (SELECT o.product_key, category, year(order_date) * 4 + quarter(order_date) - 1 AS q, sum(quantity)::BIGINT AS n,
             sum(o.unit_price * quantity - round(o.unit_price * quantity * discount_pct * 0.01, 2))::DECIMAL(18,2) AS r, sum(o.unit_cost * quantity)::DECIMAL(18,2) AS c
      FROM o JOIN sc_products USING (product_key) GROUP BY ALL),
b AS (SELECT min(q) + 4 AS first, max(q) AS last FROM p),
j AS (SELECT coalesce(now.q, past.q + 4) AS q, coalesce(now.category, past.category) AS category, now.n AS n1, now.r AS r1, now.c AS c1, past.n AS n0, past.r AS r0, past.c AS c0
      FROM p now FULL JOIN p past ON now.product_key = past.product_key AND now.q = past.q + 4),
x AS (SELECT * FROM j JOIN b ON q BETWEEN first AND last)
SELECT (q // 4)::VARCHAR || '-Q' || (q % 4 + 1)::VARCHAR AS quarter, category,
       round(coalesce(sum(r0 - c0), 0), 2) AS gross_profit_then,
       round(coalesce(sum((n1 - n0) * (r0 - c0)::DOUBLE / n0), 0), 2) AS volume_effect,
       round(coalesce(sum(n1 * (r1::DOUBLE / n1 - r0::DOUBLE / n0)), 0), 2) AS price_effect,
       round(coalesce(sum(n1 * (c0::DOUBLE / n0 - c1::DOUBLE / n1)), 0), 2) AS cost_effect,
       coalesce(sum(r1 - c1) FILTER (WHERE n0 IS NULL), 0) AS new_products,
       coalesce(-sum(r0 - c0) FILTER (WHERE n1 IS NULL), 0) AS dropped_products,
       coalesce(sum(r1 - c1), 0) AS gross_profit_now
FROM x GROUP BY ALL
