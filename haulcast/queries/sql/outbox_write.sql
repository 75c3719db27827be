-- uses: pulled_rows
SELECT feed, natural_key, '/loads/' || feed || '-requests' AS endpoint, ship_id AS load_number,
       strftime(event_time, '%Y-%m-%dT%H:%M:%SZ') AS date_time,
       payload_json ->> 'eventCity' AS event_city, payload_json
FROM pulled_rows
ANTI JOIN delivery_ledger USING (feed, natural_key)
WHERE skip_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY feed, natural_key
    ORDER BY updated_at_utc, source_id, order_id, driver_assignment_id) = 1
