-- uses: checked_rows, next_windows, final_results
-- Five runs of each feed. Each row hands the watermark and the keys recorded so far to the next.
WITH RECURSIVE source_rows AS (
    SELECT feed, natural_key, updated_at_utc, delivery_status IS NOT NULL AS in_ledger
    FROM checked_rows
    LEFT JOIN delivery_ledger USING (feed, natural_key)
), runs AS (
    SELECT feed, 0 AS run_no, NULL::TIMESTAMP AS run_started_utc, NULL::TIMESTAMP AS cursor_start,
           0::BIGINT AS rows_seen, 0::BIGINT AS rows_sent, 0::BIGINT AS rows_dlq,
           0::BIGINT AS rows_skipped_invalid, 0::BIGINT AS rows_transient_failed,
           watermark AS watermark_after, []::VARCHAR[] AS delivered, []::VARCHAR[] AS recorded
    FROM next_windows
    UNION ALL (
        WITH upcoming AS (
            SELECT feed, run_no + 1 AS next_no, watermark_after AS watermark, recorded,
                   TIMESTAMP '2026-03-10'
                       + to_minutes(run_no * if(feed = 'trace', 15, 60)) AS started,
                   greatest(watermark - INTERVAL 5 MINUTE, started - INTERVAL 72 HOUR) AS opening
            FROM runs
            WHERE run_no < 5
        ), pulled AS (
            SELECT s.*, started AS run_started_utc
            FROM source_rows s
            JOIN upcoming USING (feed)
            WHERE updated_at_utc > opening AND updated_at_utc <= started
        ), seen AS (
            SELECT feed, count(*) AS total, count(*) - count(natural_key) AS invalid
            FROM pulled
            GROUP BY feed
        ), due AS (
            SELECT DISTINCT feed, natural_key, run_started_utc
            FROM pulled
            ANTI JOIN (SELECT feed, unnest(recorded) AS natural_key FROM upcoming)
                USING (feed, natural_key)
            WHERE natural_key IS NOT NULL AND NOT in_ledger
        ), answered AS (
            SELECT feed, count(*) FILTER (delivery_status = 'sent') AS sent,
                   count(*) FILTER (delivery_status <> 'sent') AS rejected,
                   count(*) FILTER (delivery_status IS NULL) AS failed, list(natural_key) AS posted,
                   list(natural_key) FILTER (delivery_status IS NOT NULL) AS settled
            FROM due
            LEFT JOIN final_results USING (feed, natural_key, run_started_utc)
            GROUP BY feed
        )
        SELECT feed, next_no, started, opening, coalesce(total, 0), coalesce(sent, 0),
               coalesce(rejected, 0), coalesce(invalid, 0), coalesce(failed, 0),
               if(failed > 0, watermark, started), posted, list_concat(recorded, settled)
        FROM upcoming
        LEFT JOIN seen USING (feed)
        LEFT JOIN answered USING (feed)
    )
)
SELECT *,
       rows_seen - rows_sent - rows_dlq - rows_skipped_invalid - rows_transient_failed
           AS rows_skipped_dedup,
       CASE WHEN rows_transient_failed > 0 THEN 'failed_transient'
            WHEN rows_seen = 0 THEN 'no_data' ELSE 'success' END AS run_status
FROM runs
WHERE run_no > 0
