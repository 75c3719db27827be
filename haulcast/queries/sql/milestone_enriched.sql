-- uses: customer_orders, latest_ship_id
SELECT e.stop_event_id, o.order_id, s.route_id, l.ship_id, e.event_type,
       e.late_arrival_reason_code, e.actual_event_at_utc, e.actual_timezone, s.locality,
       s.administrative_area1_code, s.stop_sequence, e.updated_at_utc
FROM route_stops s
JOIN routes USING (route_id)
JOIN customer_orders o USING (load_number)
JOIN latest_ship_id l USING (order_id)
JOIN stop_events e USING (route_stop_id)
WHERE e.actual_event_at_utc IS NOT NULL
