-- uses: feed_documents
SELECT feed, natural_key, ship_id, event_time, copies AS rows_skipped,
       delivery_status AS prior_status, response_code,
       coalesce(sent_at_utc, failed_at_utc) AS recorded_at_utc
FROM feed_documents
JOIN delivery_ledger USING (feed, natural_key)
