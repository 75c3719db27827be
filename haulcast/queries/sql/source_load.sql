WITH cells AS (
    SELECT 'tracking_updates' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM tracking_updates)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stop_events', * FROM (SELECT COLUMNS(*)::TEXT FROM stop_events)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'route_stops', * FROM (SELECT COLUMNS(*)::TEXT FROM route_stops)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'routes', * FROM (SELECT COLUMNS(*)::TEXT FROM routes)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'freight_orders', * FROM (SELECT COLUMNS(*)::TEXT FROM freight_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_references', * FROM (SELECT COLUMNS(*)::TEXT FROM order_references)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'driver_assignments', * FROM (SELECT COLUMNS(*)::TEXT FROM driver_assignments)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count, count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY ALL
