-- uses: feed_documents
SELECT feed, event_time::DATE AS event_day, count(*) AS documents,
       count(delivery_status) AS already_recorded,
       count(*) FILTER (delivery_status IS NULL) AS queued,
       count(DISTINCT ship_id) FILTER (delivery_status IS NULL) AS queued_shipments
FROM feed_documents
LEFT JOIN delivery_ledger USING (feed, natural_key)
GROUP BY ALL
