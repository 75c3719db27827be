-- uses: run_outcomes, final_results
SELECT feed, natural_key, delivery_status, response_code, response_body, sent_at_utc, failed_at_utc
FROM delivery_ledger
UNION ALL
SELECT * EXCLUDE (run_started_utc)
FROM final_results
SEMI JOIN (FROM run_outcomes WHERE outcome IN ('sent', 'dlq')) USING (feed, natural_key)
WHERE run_started_utc = TIMESTAMP '2026-03-10'
