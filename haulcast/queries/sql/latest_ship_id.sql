-- uses: usable_ship_ids
SELECT order_id,
       first(ship_id ORDER BY updated_at_utc DESC, ship_id DESC)
           FILTER (updated_at_utc IS NOT NULL) AS ship_id,
       max(updated_at_utc) AS updated_at_utc,
       count(DISTINCT ship_id) AS distinct_values
FROM usable_ship_ids
GROUP BY order_id
