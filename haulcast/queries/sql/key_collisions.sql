-- uses: checked_rows
SELECT feed, natural_key, count(DISTINCT payload_json) AS payload_variants,
       count(DISTINCT source_id) AS source_rows, count(DISTINCT order_id) AS order_count,
       min(source_id) AS first_source_id
FROM checked_rows
WHERE skip_reason IS NULL
GROUP BY ALL
HAVING payload_variants > 1
