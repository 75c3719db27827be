-- uses: feed_documents
WITH latest AS (
    SELECT *, count(*) OVER shipment AS total
    FROM feed_documents
    WINDOW shipment AS (PARTITION BY feed, ship_id)
    QUALIFY row_number() OVER (shipment ORDER BY event_time DESC, natural_key DESC) = 1
)
SELECT ship_id, coalesce(t.total, 0) AS trace_documents,
       coalesce(m.total, 0) AS milestone_documents,
       m.payload_json ->> 'eventCode' AS last_event_code, m.event_time AS last_event_time,
       (t.payload_json ->> '$.traces[0].coordinate.latitude')::DOUBLE AS last_latitude,
       (t.payload_json ->> '$.traces[0].coordinate.longitude')::DOUBLE AS last_longitude,
       t.event_time AS last_position_time
FROM (FROM latest WHERE feed = 'trace') t
FULL JOIN (FROM latest WHERE feed = 'milestone') m USING (ship_id)
