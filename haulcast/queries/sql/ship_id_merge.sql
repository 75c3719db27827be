-- uses: usable_ship_ids, latest_ship_id
SELECT order_id, ship_id, updated_at_utc, previous_ship_id,
       CASE WHEN previous_ship_id IS NULL THEN 'inserted'
            WHEN previous_ship_id <> ship_id THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM latest_ship_id
LEFT JOIN (
    SELECT order_id, last(ship_id ORDER BY updated_at_utc, ship_id) AS previous_ship_id
    FROM usable_ship_ids
    WHERE updated_at_utc <= TIMESTAMP '2026-03-07'
    GROUP BY order_id
) USING (order_id)
WHERE ship_id IS NOT NULL
