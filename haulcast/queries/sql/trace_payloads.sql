-- uses: checked_traces
SELECT tracking_update_id, order_id, driver_assignment_id, updated_at_utc, natural_key, payload
FROM checked_traces
WHERE skip_reason IS NULL
