-- uses: candidate_pairs, next_windows
SELECT count(*) AS rows_before_ship_id_filter, count(ship_id) AS rows_with_ship_id,
       count(*) - count(ship_id) AS rows_without_ship_id
FROM candidate_pairs
JOIN next_windows USING (feed)
WHERE feed = 'milestone' AND is_customer
  AND updated_at_utc > cursor_start AND updated_at_utc <= run_started_utc
