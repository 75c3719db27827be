-- uses: undelivered_documents, final_results
SELECT feed, natural_key, ship_id, event_time,
       CASE first(delivery_status ORDER BY run_started_utc)
           WHEN 'sent' THEN 'sent' WHEN 'failed_permanently' THEN 'dlq' ELSE 'pending'
       END AS outcome
FROM undelivered_documents
LEFT JOIN final_results USING (feed, natural_key)
GROUP BY feed, natural_key, ship_id, event_time
