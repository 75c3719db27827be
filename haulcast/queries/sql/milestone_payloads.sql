-- uses: checked_milestones
SELECT stop_event_id, order_id, updated_at_utc, natural_key, payload
FROM checked_milestones
WHERE skip_reason IS NULL
