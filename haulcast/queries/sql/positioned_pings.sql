SELECT *
FROM tracking_updates
WHERE is_deleted = false
  AND current_location_latitude IS NOT NULL AND current_location_longitude IS NOT NULL
