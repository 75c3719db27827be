-- uses: checked_rows
SELECT feed, natural_key, source_id, order_id, ship_id, event_time,
       count(*) OVER same_key AS copies, max(updated_at_utc) OVER same_key AS last_updated_utc,
       payload_json
FROM checked_rows
WHERE skip_reason IS NULL
WINDOW same_key AS (PARTITION BY feed, natural_key)
QUALIFY row_number() OVER (
    same_key ORDER BY updated_at_utc, source_id, order_id, driver_assignment_id) = 1
