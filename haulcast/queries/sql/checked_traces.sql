-- uses: trace_enriched, trace_resources, local_time_fields
SELECT e.*,
       CASE WHEN ship_id IS NULL THEN 'missing_ship_id'
            WHEN source_created_at_utc IS NULL THEN 'missing_time'
            WHEN zone_offset IS NULL THEN 'bad_zone' END AS skip_reason,
       sha256('trace|' || ship_id || '|'
              || coalesce(resource_id,
                          current_location_latitude || ',' || current_location_longitude)
              || '|' || iso_time) AS natural_key,
       {loadNumber: ship_id, source: 'carrier',
        traces: [{time: {dateTime: date_time, timeZoneCode: zone_code,
                         timeZoneOffset: zone_offset},
                  coordinate: {latitude: current_location_latitude,
                               longitude: current_location_longitude},
                  resourceId: resource_id, resourceType: resource_type,
                  stopsequenceNumber: if(stop_sequence >= 1, stop_sequence, NULL)}],
        eventCity: nullif(current_location_city, ''),
        eventState: nullif(current_location_state, '')} AS payload
FROM trace_enriched e
JOIN (SELECT DISTINCT * FROM trace_resources) r
  ON r.tracking_update_id = e.tracking_update_id
 AND r.driver_assignment_id IS NOT DISTINCT FROM e.driver_assignment_id
LEFT JOIN local_time_fields t ON t.feed = 'trace' AND t.source_id = e.tracking_update_id
