-- uses: attempt_rollup
SELECT feed, natural_key, delivery_status, response_code,
       coalesce(response_body[:8000], '') AS response_body,
       if(delivery_status = 'sent', finished_at_utc, NULL) AS sent_at_utc,
       if(delivery_status <> 'sent', finished_at_utc, NULL) AS failed_at_utc, run_started_utc
FROM attempt_rollup
WHERE delivery_status <> 'failed_transient'
