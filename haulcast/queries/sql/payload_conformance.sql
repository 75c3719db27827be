-- uses: feed_documents
SELECT feed, natural_key, ship_id,
       [name FOR name IN [
           if(feed = 'trace' AND (payload_json ->> 'eventState') NOT SIMILAR TO '[A-Za-z]{2}',
              'bad_state', NULL),
           if(feed = 'trace' AND NOT json_exists(payload_json, 'eventCity'), 'missing_city', NULL),
           if(feed = 'trace' AND NOT json_exists(payload_json, '$.traces[0].resourceId'),
              'missing_resource', NULL),
           if(len(payload_json -> '$..stopsequenceNumber') = 0, 'missing_sequence', NULL),
           if(feed = 'trace' AND NOT json_exists(payload_json, 'eventState'), 'missing_state', NULL)
       ] IF name IS NOT NULL] AS violations
FROM feed_documents
WHERE len(violations) > 0
