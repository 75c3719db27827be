-- uses: classified_attempts
SELECT feed, natural_key, count(*) AS acceptances, bool_or(attempt_no IS NULL) AS in_ledger,
       count(DISTINCT run_started_utc) AS run_count, min(attempted_at_utc) AS first_attempt_utc,
       max(attempted_at_utc) AS last_attempt_utc
FROM (FROM classified_attempts UNION ALL BY NAME FROM delivery_ledger)
WHERE delivery_status = 'sent'
GROUP BY ALL
HAVING count(*) > 1
