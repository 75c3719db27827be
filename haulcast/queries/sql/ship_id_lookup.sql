SELECT reference_value AS ship_id, order_id, o.order_number, customer_order_number, o.load_number,
       customer_name, customer_code, route_id, carrier_name, carrier_code, carrier_id
FROM order_references
JOIN freight_orders o USING (order_id)
LEFT JOIN routes USING (load_number)
WHERE reference_type = 'Ship ID' AND NOT is_deleted AND reference_value IS NOT NULL
