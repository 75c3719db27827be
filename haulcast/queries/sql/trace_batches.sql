-- uses: undelivered_documents
SELECT ship_id, ((n + 99) // 100)::INT AS batch_no, count(*)::INT AS trace_count,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       list(natural_key ORDER BY n) AS natural_keys
FROM (
    SELECT *, row_number() OVER (PARTITION BY ship_id ORDER BY event_time, natural_key) AS n
    FROM undelivered_documents
    WHERE feed = 'trace'
)
GROUP BY ALL
