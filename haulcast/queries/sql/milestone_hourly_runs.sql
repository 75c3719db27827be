-- uses: consecutive_runs, final_results
WITH posts AS (
    SELECT feed, run_started_utc, cursor_start, unnest(delivered) AS natural_key
    FROM consecutive_runs
    WHERE feed = 'milestone'
)
SELECT natural_key, run_started_utc, cursor_start, delivery_status, response_code, runs_delivered
FROM (SELECT *, count(*) OVER (PARTITION BY natural_key) AS runs_delivered FROM posts)
JOIN final_results USING (feed, natural_key, run_started_utc)
