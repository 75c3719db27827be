-- uses: route_equipment
WITH trimmed AS (
    SELECT tracking_update_id, driver_assignment_id,
           [regexp_replace(v, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g')
            FOR v IN [trailer_number, first_trailer, tractor_identifier, tractor_number,
                      driver1_name]] AS names
    FROM tracking_updates
    LEFT JOIN route_equipment USING (route_id)
    LEFT JOIN (FROM driver_assignments WHERE NOT is_deleted) USING (route_id)
), chosen AS (
    SELECT *, list_position([v <> '' AND (i = 5 OR upper(v) <> 'UNKNOWN') FOR v, i IN names],
                            true) AS choice
    FROM trimmed
)
SELECT tracking_update_id, driver_assignment_id, names[choice] AS resource_id,
       ['Trailer', 'Trailer', 'Truck', 'Truck', 'Driver'][choice] AS resource_type
FROM chosen
