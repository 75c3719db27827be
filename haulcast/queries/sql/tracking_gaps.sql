-- uses: tracked_pings
WITH gaps AS (
    SELECT route_id, lag(moment) OVER (PARTITION BY route_id ORDER BY moment) AS gap_start,
           moment AS gap_end, date_diff('microsecond', gap_start, gap_end) / 1e6 AS gap_seconds
    FROM tracked_pings
    QUALIFY gap_seconds > 7200
)
SELECT g.*, count(DISTINCT stop_event_id) AS events_inside
FROM gaps g
LEFT JOIN stop_events e
  ON e.route_id = g.route_id AND actual_event_at_utc > gap_start AND actual_event_at_utc < gap_end
GROUP BY ALL
