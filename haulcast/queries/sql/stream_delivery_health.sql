-- uses: classified_attempts
SELECT feed, window_start, count(*) AS attempt_count,
       count(*) FILTER (delivery_status = 'sent') AS accepted_count,
       count(*) FILTER (delivery_status = 'failed_transient') AS transient_count,
       count(*) FILTER (delivery_status = 'failed_permanently') AS rejected_count,
       5 * accepted_count < 4 * attempt_count AS is_alert
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, attempted_at_utc)
              - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM classified_attempts
)
GROUP BY feed, window_start
