-- uses: feed_documents
SELECT ship_id, delivery_status,
       row_number() OVER (PARTITION BY ship_id ORDER BY event_time, natural_key) AS n,
       {natural_key: natural_key, event_time: event_time,
        event_code: payload_json ->> 'eventCode', event_city: payload_json ->> 'eventCity',
        delivery_status: coalesce(delivery_status, 'undelivered')} AS milestone
FROM feed_documents
LEFT JOIN delivery_ledger USING (feed, natural_key)
WHERE feed = 'milestone'
