-- uses: classified_attempts
WITH runs AS (
    SELECT feed, run_started_utc,
           avg((delivery_status = 'failed_transient')::INT) > 0.5 AS degraded
    FROM classified_attempts
    GROUP BY ALL
), stretches AS (
    SELECT *, count(*) FILTER (NOT degraded) OVER in_order AS stretch,
           lead(run_started_utc) OVER in_order AS next_run
    FROM runs
    WINDOW in_order AS (PARTITION BY feed ORDER BY run_started_utc)
)
SELECT feed, min(run_started_utc) AS first_run_utc, max(run_started_utc) AS last_run_utc,
       count(DISTINCT run_started_utc) AS run_count, count(*) AS attempt_count,
       count(*) FILTER (delivery_status = 'failed_transient') AS transient_count,
       count(DISTINCT natural_key) AS document_count,
       last(next_run ORDER BY run_started_utc) AS recovered_run_utc
FROM classified_attempts
JOIN stretches USING (feed, run_started_utc)
WHERE degraded
GROUP BY feed, stretch
