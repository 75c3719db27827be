-- uses: usable_ship_ids
WITH changes AS (
    SELECT order_id, max(ship_id) AS written, updated_at_utc AS valid_from
    FROM usable_ship_ids
    WHERE updated_at_utc IS NOT NULL
    GROUP BY order_id, updated_at_utc
    QUALIFY written IS DISTINCT FROM
            lag(max(ship_id)) OVER (PARTITION BY order_id ORDER BY updated_at_utc)
)
SELECT order_id, (row_number() OVER in_order)::INT AS version_no, written AS ship_id, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY order_id ORDER BY valid_from)
