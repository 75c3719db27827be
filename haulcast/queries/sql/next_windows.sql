SELECT feed, last_synced_at_utc AS watermark, TIMESTAMP '2026-03-10' AS run_started_utc,
       greatest(watermark - INTERVAL 5 MINUTE, run_started_utc - INTERVAL 72 HOUR) AS cursor_start
FROM (VALUES ('trace'), ('milestone')) AS feeds(feed)
LEFT JOIN feed_watermarks USING (feed)
