-- uses: checked_rows
SELECT feed, source_id, order_id, skip_reason, count(*) AS row_count
FROM checked_rows
WHERE skip_reason IS NOT NULL
GROUP BY ALL
