-- uses: attempt_rollup
WITH runs AS (
    SELECT run_id, feed, run_started_utc, count(natural_key) AS deliveries,
           count(*) FILTER (delivery_status = 'failed_transient') AS transient_deliveries
    FROM feed_runs
    LEFT JOIN attempt_rollup USING (feed, run_started_utc)
    GROUP BY ALL
), chained AS (
    SELECT r.*,
           coalesce((SELECT max(e.run_started_utc) FROM runs e
                     WHERE e.feed = r.feed AND e.run_started_utc < r.run_started_utc
                       AND e.transient_deliveries = 0), last_synced_at_utc) AS watermark
    FROM runs r
    LEFT JOIN feed_watermarks USING (feed)
)
SELECT run_id, feed, run_started_utc,
       greatest(watermark - INTERVAL 5 MINUTE, run_started_utc - INTERVAL 72 HOUR) AS cursor_start,
       deliveries, transient_deliveries, transient_deliveries = 0 AS advanced,
       if(advanced, run_started_utc, watermark) AS watermark_after,
       greatest(date_diff('microsecond', watermark, cursor_start) / 1e6, 0) AS lost_seconds
FROM chained
