-- uses: tracked_pings
SELECT DISTINCT stop_event_id, route_id, event_type, actual_event_at_utc
FROM stop_events e
WHERE route_id IS NOT NULL AND actual_event_at_utc IS NOT NULL AND NOT EXISTS (
    FROM tracked_pings p
    WHERE p.route_id = e.route_id
      AND moment BETWEEN actual_event_at_utc - INTERVAL 30 MINUTE
                     AND actual_event_at_utc + INTERVAL 30 MINUTE)
