-- uses: track_steps
WITH measured AS (
    SELECT *,
           2 * 6371 * asin(sqrt(sin(radians(latitude - earlier.latitude) / 2) ^ 2
                                + cos(radians(latitude)) * cos(radians(earlier.latitude))
                                  * sin(radians(longitude - earlier.longitude) / 2) ^ 2)) AS km,
           km / (date_diff('microsecond', earlier.moment, moment) / 3.6e9) AS speed
    FROM track_steps
)
SELECT route_id, count(*) AS point_count, min(moment) AS first_at, max(moment) AS last_at,
       count(*) FILTER (speed > 160) AS jump_count,
       coalesce(sum(km) FILTER (speed <= 160), 0) AS distance_km
FROM measured
GROUP BY route_id
