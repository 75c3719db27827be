-- uses: event_codes
SELECT event_type, coalesce(nullif(late_arrival_reason_code, ''), 'NS') AS reason_code,
       coalesce(c.event_code, 'A9') AS event_code, c.event_code IS NOT NULL AS is_mapped,
       count(DISTINCT stop_event_id) AS event_count
FROM stop_events
LEFT JOIN event_codes c USING (event_type)
GROUP BY ALL
