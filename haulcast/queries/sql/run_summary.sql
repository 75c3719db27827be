-- uses: log_ingest
WITH counts AS (
    SELECT feed, run_started_utc, count(*) FILTER (kind = 'answer sent') AS rows_sent,
           count(*) FILTER (kind = 'row_skipped_dedup') AS rows_skipped_dedup,
           count(*) FILTER (kind IN ('answer failed_permanently', 'row_failed_unexpected'))
               AS rows_dlq,
           count(*) FILTER (kind = 'row_skipped_invalid') AS rows_skipped_invalid,
           count(*) FILTER (kind = 'answer failed_transient') AS rows_transient_failed
    FROM (SELECT *, if(event_name = 'receiver_response', 'answer ' || delivery_status,
                       event_name) AS kind
          FROM log_ingest)
    WHERE feed IS NOT NULL AND run_started_utc IS NOT NULL
    GROUP BY ALL
)
SELECT feed, run_started_utc,
       if(rows_transient_failed > 0, 'failed_transient', 'success') AS run_status,
       rows_sent + rows_skipped_dedup + rows_dlq + rows_skipped_invalid + rows_transient_failed
           AS rows_seen,
       * EXCLUDE (feed, run_started_utc)
FROM counts
WHERE rows_seen > 0
