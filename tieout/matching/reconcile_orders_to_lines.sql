-- Prices go through text so that they are rounded by their decimal digits.
WITH o AS (
    SELECT o_orderkey AS orderkey, coalesce(try_cast(o_totalprice::VARCHAR AS DECIMAL(38, 2)), 0) AS amount FROM orders
),
l AS (
    SELECT l_orderkey AS orderkey, coalesce(sum(try_cast(l_extendedprice::VARCHAR AS DECIMAL(38, 2))), 0) AS amount
    FROM lineitem
    GROUP BY l_orderkey
)
SELECT orderkey, coalesce(o.amount, 0) AS order_total, coalesce(l.amount, 0) AS line_total,
       order_total - line_total AS difference, abs(difference) > 1000 AS mismatch,
       CASE WHEN l.amount IS NULL THEN 'left_only' WHEN o.amount IS NULL THEN 'right_only' ELSE 'both' END AS _merge
FROM o
FULL JOIN l USING (orderkey)
