-- uses: positioned_pings
SELECT route_id, tracking_update_id, source_created_at_utc, current_location_latitude,
       current_location_longitude, current_location_city
FROM positioned_pings
WHERE route_id IS NOT NULL AND source_created_at_utc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY route_id ORDER BY source_created_at_utc DESC, tracking_update_id DESC) = 1
