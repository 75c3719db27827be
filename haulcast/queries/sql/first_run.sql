-- uses: checked_rows, next_windows, final_results
WITH pulled AS (
    FROM checked_rows
    WHERE updated_at_utc > TIMESTAMP '2026-03-07' AND updated_at_utc <= TIMESTAMP '2026-03-10'
), counts AS (
    SELECT feed, run_started_utc, count(source_id) AS seen, count(skip_reason) AS invalid,
           count(DISTINCT natural_key) AS posted,
           count(DISTINCT natural_key) FILTER (delivery_status = 'sent') AS sent,
           count(DISTINCT natural_key) FILTER (delivery_status <> 'sent') AS rejected
    FROM next_windows
    LEFT JOIN pulled USING (feed)
    LEFT JOIN final_results USING (feed, natural_key, run_started_utc)
    GROUP BY ALL
)
SELECT feed, TIMESTAMP '2026-03-07' AS cursor_start,
       CASE WHEN posted > sent + rejected THEN 'failed_transient'
            WHEN seen = 0 THEN 'no_data' ELSE 'success' END AS run_status,
       seen AS rows_seen, sent AS rows_sent, seen - invalid - posted AS rows_skipped_dedup,
       rejected AS rows_dlq, invalid AS rows_skipped_invalid,
       posted - sent - rejected AS rows_transient_failed, sent + rejected AS ledger_rows,
       if(rows_transient_failed = 0, run_started_utc, NULL) AS watermark_after
FROM counts
