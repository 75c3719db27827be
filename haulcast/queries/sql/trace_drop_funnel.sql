-- uses: candidate_pairs
WITH pairs AS (FROM candidate_pairs WHERE feed = 'trace'), staged AS (
    SELECT updated_at_utc::DATE AS update_day,
           CASE WHEN is_deleted IS NOT FALSE THEN 'not_live'
                WHEN current_location_latitude + current_location_longitude IS NULL
                    THEN 'no_position'
                WHEN (route_id IN (SELECT route_id FROM routes)) IS NOT TRUE THEN 'no_route'
                WHEN tracking_update_id NOT IN (SELECT source_id FROM pairs) THEN 'no_order'
                WHEN tracking_update_id NOT IN (SELECT source_id FROM pairs WHERE is_customer)
                    THEN 'other_customer'
                WHEN tracking_update_id NOT IN (
                    SELECT source_id FROM pairs WHERE is_customer AND ship_id IS NOT NULL)
                    THEN 'no_ship_id'
                ELSE 'eligible' END AS stage
    FROM tracking_updates
)
SELECT update_day, stage, count(*) AS ping_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY update_day) AS day_share
FROM staged
GROUP BY update_day, stage
