-- uses: positioned_pings
WITH pings AS (
    SELECT carrier_id, count(DISTINCT route_id) AS tracked, count(*) AS total,
           count(*) FILTER (updated_at_utc > source_created_at_utc + INTERVAL 15 MINUTE) AS slow
    FROM (SELECT DISTINCT * FROM positioned_pings)
    JOIN routes USING (route_id)
    GROUP BY carrier_id
), arrivals AS (
    SELECT carrier_id, count(*) AS total,
           count(*) FILTER (late_arrival_reason_code NOT IN ('', 'NS')) AS late
    FROM (SELECT DISTINCT * FROM stop_events)
    JOIN routes USING (route_id)
    WHERE event_type = 'Driver Arrival' AND actual_event_at_utc IS NOT NULL
    GROUP BY carrier_id
)
SELECT c.carrier_id, route_count, coalesce(tracked, 0) / route_count AS tracked_share,
       coalesce(p.total, 0) AS ping_count, coalesce(slow, 0) AS slow_pings,
       coalesce(a.total, 0) AS arrival_count, coalesce(late, 0) AS late_arrivals,
       (a.total - late) / a.total AS on_time_share
FROM (SELECT carrier_id, count(*) AS route_count FROM routes GROUP BY carrier_id) c
LEFT JOIN pings p ON p.carrier_id IS NOT DISTINCT FROM c.carrier_id
LEFT JOIN arrivals a ON a.carrier_id IS NOT DISTINCT FROM c.carrier_id
