-- uses: checked_traces, checked_milestones
-- Both extracts in one shape. The JSON loses its null members, and tiny coordinates take the
-- notation that Spark writes them in.
WITH both_feeds AS (
    SELECT 'trace' AS feed, tracking_update_id AS source_id, order_id, driver_assignment_id,
           ship_id, source_created_at_utc AS event_time, updated_at_utc, skip_reason, natural_key,
           [if(x <> 0 AND abs(x) < 0.001,
               regexp_replace(printf('%.14E', x), '(\.\d+?)0*E-0*', '\1E-'), x::VARCHAR)
            FOR x IN [current_location_latitude, current_location_longitude]] AS degrees,
           regexp_replace(to_json(payload)::VARCHAR, '\{"latitude":[^}]*',
                          '{"latitude":' || degrees[1] || ',"longitude":' || degrees[2]) AS text
    FROM checked_traces
    UNION ALL
    SELECT 'milestone', stop_event_id, order_id, NULL, ship_id, actual_event_at_utc,
           updated_at_utc, skip_reason, natural_key, NULL, to_json(payload)::VARCHAR
    FROM checked_milestones
)
SELECT * EXCLUDE (natural_key, degrees, text),
       if(skip_reason IS NULL, natural_key, NULL) AS natural_key,
       if(skip_reason IS NULL, regexp_replace(text, ',"\w+":null', '', 'g'), NULL) AS payload_json
FROM both_feeds
