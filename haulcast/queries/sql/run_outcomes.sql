-- uses: pulled_rows, final_results
WITH judged AS (
    SELECT feed, natural_key, watermark, run_started_utc,
           CASE WHEN skip_reason IS NOT NULL THEN 'invalid'
                WHEN l.delivery_status IS NOT NULL
                     OR row_number() OVER (PARTITION BY feed, natural_key) > 1 THEN 'dedup'
                WHEN r.delivery_status = 'sent' THEN 'sent'
                WHEN r.delivery_status = 'failed_permanently' THEN 'dlq'
                ELSE 'transient' END AS outcome
    FROM pulled_rows
    LEFT JOIN delivery_ledger l USING (feed, natural_key)
    LEFT JOIN final_results r USING (feed, natural_key, run_started_utc)
)
SELECT feed, natural_key, outcome, count(*) AS row_count,
       if(bool_or(outcome = 'transient') OVER (PARTITION BY feed), watermark,
          run_started_utc) AS watermark_after
FROM judged
GROUP BY feed, natural_key, outcome, watermark, run_started_utc
