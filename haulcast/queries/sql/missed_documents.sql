-- uses: undelivered_documents, next_windows
SELECT feed, natural_key, ship_id, event_time, last_updated_utc,
       CASE WHEN last_updated_utc IS NULL THEN 'no_update_time'
            WHEN last_updated_utc <= watermark - INTERVAL 5 MINUTE THEN 'behind_watermark'
            ELSE 'beyond_lookback' END AS miss_reason
FROM undelivered_documents
JOIN next_windows USING (feed)
WHERE (last_updated_utc > cursor_start) IS NOT TRUE
