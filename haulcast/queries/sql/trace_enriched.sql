-- uses: positioned_pings, customer_orders, latest_ship_id, route_equipment
SELECT p.tracking_update_id, o.order_id, a.driver_assignment_id, p.route_id, l.ship_id,
       p.current_location_city, p.current_location_state, p.source_created_at_utc,
       p.source_created_at_timezone, p.current_location_latitude, p.current_location_longitude,
       s.stop_sequence, p.trailer_number, e.first_trailer, a.tractor_identifier, e.tractor_number,
       a.driver1_name, p.updated_at_utc
FROM positioned_pings p
JOIN routes USING (route_id)
JOIN customer_orders o USING (load_number)
JOIN latest_ship_id l USING (order_id)
LEFT JOIN route_equipment e USING (route_id)
LEFT JOIN (FROM driver_assignments WHERE NOT is_deleted) a USING (route_id)
LEFT JOIN route_stops s ON s.route_stop_id = p.stop_id
