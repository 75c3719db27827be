-- uses: tracked_pings
WITH points AS (
    SELECT *
    FROM tracked_pings
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    QUALIFY row_number() OVER (PARTITION BY route_id, moment ORDER BY tracking_update_id DESC) = 1
)
SELECT *, lag(points) OVER (PARTITION BY route_id ORDER BY moment) AS earlier FROM points
