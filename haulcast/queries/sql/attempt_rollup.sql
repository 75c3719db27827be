-- uses: classified_attempts
SELECT feed, run_started_utc, natural_key, delivery_status,
       if(is_final, response_code, NULL) AS response_code,
       CASE WHEN NOT is_final THEN NULL
            WHEN length(response_body) > 32000 THEN response_body[:32000] || '...[truncated]'
            ELSE response_body END AS response_body,
       attempt_no AS attempts, attempted_at_utc AS finished_at_utc
FROM (SELECT *, delivery_status <> 'failed_transient' AS is_final FROM classified_attempts)
WHERE attempt_no <= 5
QUALIFY row_number() OVER (
    PARTITION BY feed, run_started_utc, natural_key
    ORDER BY is_final DESC, if(is_final, attempt_no, -attempt_no)) = 1
