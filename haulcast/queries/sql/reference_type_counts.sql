SELECT reference_type, count(*) AS row_count,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS type_rank
FROM order_references
WHERE NOT is_deleted
GROUP BY reference_type
