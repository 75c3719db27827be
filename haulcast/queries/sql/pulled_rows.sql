-- uses: checked_rows, next_windows
SELECT *
FROM checked_rows
JOIN next_windows USING (feed)
WHERE updated_at_utc > cursor_start AND updated_at_utc <= run_started_utc
