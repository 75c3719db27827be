-- uses: checked_rows
SELECT feed, source_id, order_id, skip_reason, natural_key, payload_json
FROM checked_rows
WHERE updated_at_utc > TIMESTAMP '2026-03-09' AND updated_at_utc <= TIMESTAMP '2026-03-10'
QUALIFY row_number() OVER (
    PARTITION BY feed
    ORDER BY if(feed = 'trace', event_time, updated_at_utc), source_id, order_id,
             driver_assignment_id) = 1
