-- uses: ledger_upsert
SELECT feed, natural_key, delivery_status, response_code,
       coalesce(sent_at_utc, failed_at_utc) AS terminal_at_utc, 1::BIGINT AS stored_copies
FROM ledger_upsert
WHERE (feed IN ('trace', 'milestone') AND terminal_at_utc < '2025-10-03') IS NOT TRUE
