-- uses: stop_dwell
WITH visits AS (
    SELECT d.*, upper(trim(locality, ' ')) AS city,
           upper(trim(administrative_area1_code, ' ')) AS state,
           row_number() OVER (PARTITION BY s.route_id ORDER BY stop_sequence, route_stop_id) AS n
    FROM route_stops s
    JOIN stop_dwell d USING (route_stop_id)
    WHERE stop_sequence IS NOT NULL
)
SELECT a.route_stop_id AS from_stop_id, b.route_stop_id AS to_stop_id, a.city AS origin_city,
       a.state AS origin_state, b.city AS destination_city, b.state AS destination_state,
       a.departed_at, b.arrived_at,
       date_diff('microsecond', a.departed_at, b.arrived_at) / 1e6 AS seconds
FROM visits a
JOIN visits b ON b.route_id = a.route_id AND b.n = a.n + 1
WHERE b.arrived_at > a.departed_at
