SELECT DISTINCT * EXCLUDE (is_deleted, updated_at_utc)
FROM order_references
WHERE NOT is_deleted AND contains(lower(reference_type), 'ship')
ORDER BY order_reference_id
LIMIT 10
