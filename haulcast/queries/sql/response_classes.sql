-- uses: classified_attempts
SELECT feed, attempted_at_utc::DATE AS attempt_day, response_code,
       delivery_status AS response_class, count(*) AS attempt_count,
       count(*) FILTER (attempt_no > 1) AS retry_count,
       count(DISTINCT natural_key) AS document_count
FROM classified_attempts
GROUP BY ALL
