SELECT order_id, reference_value AS ship_id, updated_at_utc
FROM order_references
WHERE order_id IS NOT NULL AND reference_type = 'Ship ID' AND is_deleted = false
  AND trim(reference_value, ' ') <> ''
