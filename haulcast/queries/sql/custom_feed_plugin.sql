WITH keyed AS (
    SELECT DISTINCT driver_assignment_id, load_number, tractor_identifier, driver1_name,
           if(load_number <> '', sha256(concat('assignment|', load_number, '|', tractor_identifier,
                                               '|', driver1_name)), NULL) AS natural_key
    FROM driver_assignments
    LEFT JOIN routes USING (route_id)
    WHERE NOT is_deleted
)
SELECT driver_assignment_id, natural_key,
       CASE WHEN natural_key IS NULL THEN 'invalid'
            WHEN delivery_status IS NULL AND row_number() OVER (
                PARTITION BY natural_key ORDER BY driver_assignment_id) = 1 THEN 'queued'
            ELSE 'dedup' END AS outcome,
       if(outcome = 'queued',
          json_merge_patch('{}', json_object('loadNumber', load_number, 'tractor',
                                             tractor_identifier, 'driver', driver1_name))::VARCHAR,
          NULL) AS payload_json
FROM keyed
LEFT JOIN (FROM delivery_ledger WHERE feed = 'assignment') USING (natural_key)
