-- uses: milestone_enriched, event_codes, local_time_fields
SELECT e.*, iso_time,
       CASE WHEN ship_id IS NULL THEN 'missing_ship_id'
            WHEN zone_offset IS NULL THEN 'bad_zone' END AS skip_reason,
       sha256(concat('milestone|', ship_id, '|', event_type, '|', iso_time)) AS natural_key,
       {eventCode: coalesce(event_code, 'A9'),
        reasonCode: coalesce(nullif(late_arrival_reason_code, ''), 'NS'),
        loadNumber: ship_id, source: 'carrier',
        time: {dateTime: date_time, timeZoneCode: zone_code, timeZoneOffset: zone_offset},
        eventCity: nullif(locality, ''), eventState: nullif(administrative_area1_code, ''),
        stopsequenceNumber: if(stop_sequence >= 1, stop_sequence, NULL)} AS payload
FROM milestone_enriched e
LEFT JOIN event_codes USING (event_type)
JOIN local_time_fields t ON t.feed = 'milestone' AND t.source_id = e.stop_event_id
