-- uses: usable_ship_ids
WITH RECURSIVE labels AS (
    SELECT order_id, 'load ' || load_number AS label FROM freight_orders
    UNION
    SELECT order_id, 'ship ' || ship_id FROM usable_ship_ids JOIN freight_orders USING (order_id)
), reached(order_id, origin) AS (
    SELECT order_id, order_id FROM freight_orders
    UNION
    SELECT b.order_id, origin
    FROM reached
    JOIN labels a USING (order_id)
    JOIN labels b USING (label)
)
SELECT order_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY order_id
