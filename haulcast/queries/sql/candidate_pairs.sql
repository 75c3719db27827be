-- uses: positioned_pings, latest_ship_id
SELECT feed, source_id, order_id, load_number, customer_code, f.updated_at_utc,
       customer_code IN ('ALVOQ', 'BRUNTIX', 'CEVARO') AS is_customer, ship_id
FROM (
    SELECT 'trace' AS feed, tracking_update_id AS source_id, route_id, updated_at_utc
    FROM positioned_pings
    UNION ALL
    SELECT 'milestone', stop_event_id, s.route_id, updated_at_utc
    FROM stop_events
    JOIN route_stops s USING (route_stop_id)
    WHERE actual_event_at_utc IS NOT NULL
) f
JOIN routes USING (route_id)
JOIN freight_orders USING (load_number)
LEFT JOIN latest_ship_id USING (order_id)
