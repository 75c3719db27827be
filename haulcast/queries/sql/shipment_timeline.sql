-- uses: timeline_entries
SELECT ship_id, count(*) AS milestone_count,
       count(*) - count(delivery_status) AS undelivered_count,
       list(milestone ORDER BY n) AS milestones
FROM timeline_entries
GROUP BY ALL
