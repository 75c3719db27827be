WITH links(child_table, child_column, child_value, is_known) AS (
    SELECT 'tracking_updates', 'route_id', route_id::TEXT, route_id IN (SELECT route_id FROM routes)
    FROM tracking_updates
    UNION ALL
    SELECT 'stop_events', 'route_id', route_id, route_id IN (SELECT route_id FROM routes)
    FROM stop_events
    UNION ALL
    SELECT 'route_stops', 'route_id', route_id, route_id IN (SELECT route_id FROM routes)
    FROM route_stops
    UNION ALL
    SELECT 'driver_assignments', 'route_id', route_id, route_id IN (SELECT route_id FROM routes)
    FROM driver_assignments
    UNION ALL
    SELECT 'tracking_updates', 'stop_id', stop_id,
           stop_id IN (SELECT route_stop_id FROM route_stops)
    FROM tracking_updates
    UNION ALL
    SELECT 'stop_events', 'route_stop_id', route_stop_id,
           route_stop_id IN (SELECT route_stop_id FROM route_stops)
    FROM stop_events
    UNION ALL
    SELECT 'order_references', 'order_id', order_id,
           order_id IN (SELECT order_id FROM freight_orders)
    FROM order_references
    UNION ALL
    SELECT 'routes', 'load_number', load_number,
           load_number IN (SELECT load_number FROM freight_orders)
    FROM routes
    UNION ALL
    SELECT 'freight_orders', 'load_number', load_number,
           load_number IN (SELECT load_number FROM routes)
    FROM freight_orders
)
SELECT child_table, child_column, count(*) AS child_rows,
       count(*) - count(child_value) AS null_rows,
       count(child_value) FILTER (is_known IS NOT TRUE) AS orphan_rows,
       count(DISTINCT child_value) FILTER (is_known IS NOT TRUE) AS orphan_values
FROM links
GROUP BY ALL
