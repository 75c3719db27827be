-- uses: candidate_pairs
SELECT DISTINCT feed, source_id, order_id, load_number, customer_code, updated_at_utc
FROM candidate_pairs
WHERE is_customer AND ship_id IS NULL
