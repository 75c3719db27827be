WITH uses AS (
    SELECT trim(item, ' ') AS trailer, route_id, min(actual_event_at_utc) AS begins,
           max(actual_event_at_utc) AS ends
    FROM (SELECT *, unnest(string_split(trailer_numbers, ',')) AS item FROM stop_events)
    WHERE upper(trailer) NOT IN ('', 'UNKNOWN') AND actual_event_at_utc IS NOT NULL
    GROUP BY ALL
)
SELECT trailer, a.route_id AS route_id_a, b.route_id AS route_id_b,
       greatest(a.begins, b.begins) AS overlap_start, least(a.ends, b.ends) AS overlap_end
FROM uses a
JOIN uses b USING (trailer)
WHERE a.route_id < b.route_id AND overlap_end > overlap_start
