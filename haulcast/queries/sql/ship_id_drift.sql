-- uses: checked_milestones, ship_id_history
SELECT DISTINCT stop_event_id, order_id, h.ship_id AS ship_id_then, m.ship_id AS ship_id_now,
       sha256(concat('milestone|', h.ship_id, '|', event_type, '|', iso_time)) AS key_then,
       natural_key AS key_now
FROM checked_milestones m
JOIN ship_id_history h USING (order_id)
WHERE valid_from <= updated_at_utc AND (valid_to IS NULL OR valid_to > updated_at_utc)
  AND h.ship_id <> m.ship_id
