-- uses: event_codes
SELECT route_stop_id, s.route_id,
       min(actual_event_at_utc) FILTER (event_code = 'X3') AS arrived_at,
       max(actual_event_at_utc) FILTER (event_code = 'X1') AS departed_at,
       CASE WHEN departed_at >= arrived_at THEN 'complete'
            WHEN departed_at < arrived_at THEN 'reversed'
            WHEN arrived_at IS NOT NULL THEN 'no_departure'
            WHEN departed_at IS NOT NULL THEN 'no_arrival' ELSE 'unvisited' END AS visit_state,
       if(visit_state = 'complete', date_diff('microsecond', arrived_at, departed_at) / 1e6,
          NULL) AS dwell_seconds
FROM route_stops s
LEFT JOIN stop_events USING (route_stop_id)
LEFT JOIN event_codes USING (event_type)
GROUP BY route_stop_id, s.route_id
