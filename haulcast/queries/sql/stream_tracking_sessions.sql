-- uses: tracked_pings
WITH marked AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY route_id ORDER BY moment)
                       + INTERVAL 90 MINUTE AS breaks
    FROM tracked_pings
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY route_id ORDER BY moment) AS session_no
    FROM marked
)
SELECT route_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS ping_count
FROM numbered
GROUP BY route_id, session_no
