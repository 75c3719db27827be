-- uses: candidate_pairs
SELECT customer_code, updated_at_utc::DATE AS update_day, count(*) AS candidates,
       count(ship_id) AS covered, count(ship_id) / count(*) AS coverage,
       count(DISTINCT order_id) FILTER (ship_id IS NULL) AS uncovered_orders
FROM candidate_pairs
WHERE feed = 'trace' AND updated_at_utc IS NOT NULL
GROUP BY ALL
