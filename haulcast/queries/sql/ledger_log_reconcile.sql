-- uses: log_ingest
WITH lines AS (
    SELECT *
    FROM log_ingest
    WHERE event_name = 'receiver_response' AND delivery_status IN ('sent', 'failed_permanently')
      AND feed IS NOT NULL AND natural_key IS NOT NULL AND logged_at_utc IS NOT NULL
), logged AS (
    SELECT feed, natural_key, last(delivery_status ORDER BY logged_at_utc, log_id) AS log_status
    FROM lines
    GROUP BY ALL
), compared AS (
    SELECT feed, natural_key,
           CASE WHEN delivery_status IS NULL THEN 'not_in_ledger'
                WHEN log_status <> delivery_status THEN 'status_differs'
                WHEN log_status IS NULL AND coalesce(sent_at_utc, failed_at_utc)
                     BETWEEN (SELECT min(logged_at_utc) FROM lines)
                         AND (SELECT max(logged_at_utc) FROM lines) THEN 'not_in_logs'
           END AS finding,
           log_status, delivery_status AS ledger_status
    FROM logged
    FULL JOIN delivery_ledger USING (feed, natural_key)
)
SELECT * FROM compared WHERE finding IS NOT NULL
