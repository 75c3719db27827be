-- uses: pulled_rows, attempt_rollup
WITH reasoned AS (
    SELECT p.*,
           CASE WHEN skip_reason IS NOT NULL THEN skip_reason
                WHEN l.delivery_status IS NOT NULL THEN 'in_ledger'
                WHEN row_number() OVER (PARTITION BY feed, natural_key ORDER BY updated_at_utc,
                                        source_id, order_id, driver_assignment_id) > 1
                THEN 'same_run' END AS reason
    FROM pulled_rows p LEFT JOIN delivery_ledger l USING (feed, natural_key)
)
SELECT p.feed, p.run_started_utc, source_id, order_id, driver_assignment_id, ship_id, p.natural_key,
       CASE WHEN skip_reason IS NOT NULL THEN 'invalid' WHEN reason IS NOT NULL THEN 'dedup'
            WHEN delivery_status = 'sent' THEN 'sent'
            WHEN delivery_status = 'failed_permanently' THEN 'dlq' ELSE 'transient' END AS outcome,
       reason, response_code, attempts, response_body[:2000] AS response_body
FROM reasoned p
LEFT JOIN attempt_rollup a ON a.feed = p.feed AND a.run_started_utc = p.run_started_utc
                          AND a.natural_key = if(reason IS NULL, p.natural_key, NULL)
