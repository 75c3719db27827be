-- uses: trace_enriched, positioned_pings
SELECT route_id, load_number, ping_rows, count(DISTINCT order_id) AS order_count,
       coalesce(crews, 0) AS assignment_rows, count(*) AS extract_rows
FROM trace_enriched
JOIN routes USING (route_id)
JOIN (SELECT route_id, count(*) AS ping_rows FROM positioned_pings GROUP BY ALL) USING (route_id)
LEFT JOIN (SELECT route_id, count(*) AS crews FROM driver_assignments WHERE NOT is_deleted
           GROUP BY ALL) USING (route_id)
GROUP BY ALL
HAVING count(*) > ping_rows
