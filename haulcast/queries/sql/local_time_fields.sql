-- uses: zone_clocks
WITH times(feed, source_id, moment, zone) AS (
    SELECT 'trace', tracking_update_id, source_created_at_utc, source_created_at_timezone
    FROM tracking_updates
    UNION
    SELECT 'milestone', stop_event_id, actual_event_at_utc, actual_timezone FROM stop_events
), named AS (
    SELECT * REPLACE (CASE WHEN zone IS NULL THEN 'UTC'
                           WHEN zone IN (SELECT zone FROM zone_clocks) THEN zone END AS zone)
    FROM times
    WHERE moment IS NOT NULL
), shifted AS (
    SELECT *, date_diff('minute', moment, timezone(zone, timezone('UTC', moment))) AS minutes
    FROM named
)
SELECT feed, source_id, strftime(moment, '%Y-%m-%dT%H:%M:%SZ') AS date_time,
       replace(strftime(moment, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS iso_time,
       code AS zone_code,
       'UTC' || if(minutes < 0, '-', '+') || (abs(minutes) // 60)
             || if(minutes % 60 = 0, '', printf(':%02d', abs(minutes) % 60)) AS zone_offset
FROM shifted
LEFT JOIN zone_clocks USING (zone, minutes)
