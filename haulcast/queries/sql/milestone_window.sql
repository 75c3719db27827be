-- uses: milestone_enriched, next_windows
SELECT e.*
FROM milestone_enriched e
JOIN next_windows ON updated_at_utc > cursor_start AND updated_at_utc <= run_started_utc
WHERE feed = 'milestone'
