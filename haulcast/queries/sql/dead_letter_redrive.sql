-- uses: feed_documents
SELECT feed, natural_key, response_code,
       if(source_id IS NULL, 'no_source', 'requeued') AS disposition, ship_id, event_time,
       payload_json
FROM delivery_ledger
LEFT JOIN feed_documents USING (feed, natural_key)
WHERE feed IN ('trace', 'milestone') AND delivery_status = 'failed_permanently'
