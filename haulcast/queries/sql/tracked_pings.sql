-- uses: positioned_pings
SELECT DISTINCT tracking_update_id, route_id, source_created_at_utc AS moment,
       current_location_latitude AS latitude, current_location_longitude AS longitude
FROM positioned_pings
WHERE route_id IS NOT NULL AND source_created_at_utc IS NOT NULL
