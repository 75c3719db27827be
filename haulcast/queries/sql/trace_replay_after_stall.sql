-- uses: consecutive_runs
SELECT run_started_utc, cursor_start, run_status, rows_seen, rows_sent, rows_skipped_dedup,
       rows_dlq, rows_skipped_invalid, rows_transient_failed, watermark_after
FROM consecutive_runs
WHERE feed = 'trace' AND run_no <= 3
