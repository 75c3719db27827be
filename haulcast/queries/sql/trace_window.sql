-- uses: trace_enriched, next_windows
SELECT e.*
FROM trace_enriched e
JOIN next_windows ON updated_at_utc > cursor_start AND updated_at_utc <= run_started_utc
WHERE feed = 'trace'
