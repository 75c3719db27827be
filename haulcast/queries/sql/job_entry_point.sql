-- uses: ledger_after_runs, consecutive_runs
SELECT feed AS job, run_status, rows_seen, rows_sent, rows_skipped_dedup, rows_dlq,
       rows_skipped_invalid, rows_transient_failed, NULL::BIGINT AS rows_deleted,
       ((SELECT count(*) FROM delivery_ledger)
        + sum(rows_sent + rows_dlq) OVER (ORDER BY feed DESC))::BIGINT AS ledger_rows
FROM consecutive_runs
WHERE run_no = 1
UNION ALL BY NAME
SELECT 'cleanup' AS job,
       count(*) FILTER (feed IN ('trace', 'milestone') AND coalesce(sent_at_utc, failed_at_utc)
                        < TIMESTAMP '2026-03-10' - INTERVAL 180 DAY) AS rows_deleted,
       count(*) - rows_deleted AS ledger_rows
FROM ledger_after_runs
