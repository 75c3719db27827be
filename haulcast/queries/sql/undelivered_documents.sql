-- uses: feed_documents
SELECT * EXCLUDE (payload_json)
FROM feed_documents
ANTI JOIN delivery_ledger USING (feed, natural_key)
