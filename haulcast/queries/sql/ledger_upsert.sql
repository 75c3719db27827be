-- uses: final_results
SELECT * EXCLUDE (run_started_utc),
       CASE WHEN run_started_utc IS NULL THEN 'kept'
            WHEN bool_or(run_started_utc IS NULL) OVER same_key THEN 'replaced'
            ELSE 'inserted' END AS change_kind
FROM (FROM final_results UNION ALL BY NAME FROM delivery_ledger)
WINDOW same_key AS (PARTITION BY feed, natural_key)
QUALIFY row_number() OVER (same_key ORDER BY run_started_utc DESC NULLS LAST) = 1
