-- uses: checked_rows, attempt_rollup
WITH documents AS (
    SELECT feed, natural_key, ship_id, min(updated_at_utc) AS landed
    FROM checked_rows ANTI JOIN delivery_ledger USING (feed, natural_key)
    WHERE natural_key IS NOT NULL GROUP BY ALL
), waits AS (
    SELECT *, (SELECT min(finished_at_utc) FROM attempt_rollup a
               WHERE (a.feed, a.natural_key) = (d.feed, d.natural_key)
                 AND delivery_status <> 'failed_transient') AS settled
    FROM documents d
)
SELECT run_id, r.feed, run_started_utc, count(natural_key) AS waiting_documents,
       count(DISTINCT ship_id) AS waiting_shipments,
       count(*) FILTER (landed <= run_started_utc - INTERVAL 72 HOUR) AS overdue_documents,
       min(landed) FILTER (landed > run_started_utc - INTERVAL 72 HOUR) AS oldest_recent_utc
FROM feed_runs r
LEFT JOIN waits w ON w.feed = r.feed AND landed <= run_started_utc
                 AND coalesce(settled, 'infinity') > run_started_utc
GROUP BY ALL
