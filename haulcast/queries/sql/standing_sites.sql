-- uses: track_steps
WITH RECURSIVE cells AS (
    SELECT floor(latitude * 128)::INT AS cell_y, floor(longitude * 128)::INT AS cell_x,
           count(DISTINCT route_id) AS route_count
    FROM track_steps
    WHERE cell_y = floor(earlier.latitude * 128) AND cell_x = floor(earlier.longitude * 128)
    GROUP BY ALL
    HAVING route_count > 1
), reached AS (
    SELECT *, [cell_y, cell_x] AS origin FROM cells
    UNION
    SELECT c.*, origin
    FROM reached r
    JOIN cells c ON c.cell_y BETWEEN r.cell_y - 1 AND r.cell_y + 1
                AND c.cell_x BETWEEN r.cell_x - 1 AND r.cell_x + 1
)
SELECT cell_y, cell_x, route_count, min(origin)[1] AS site_y, min(origin)[2] AS site_x,
       count(*) OVER (PARTITION BY min(origin)) AS site_cells
FROM reached
GROUP BY cell_y, cell_x, route_count
