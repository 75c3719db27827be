-- uses: tracked_pings
SELECT stop_event_id, tracking_update_id, latitude, longitude,
       date_diff('microsecond', moment, actual_event_at_utc) / 1e6 AS age_seconds
FROM stop_events e
LEFT JOIN tracked_pings p
  ON p.route_id = e.route_id
 AND moment BETWEEN actual_event_at_utc - INTERVAL 2 HOUR AND actual_event_at_utc
WHERE actual_event_at_utc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY stop_event_id ORDER BY moment DESC, tracking_update_id DESC) = 1
