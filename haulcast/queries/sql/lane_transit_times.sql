-- uses: route_legs
SELECT origin_city, origin_state, destination_city, destination_state, count(*) AS leg_count,
       avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds)[(count(*) * 50 + 99) // 100] AS p50_seconds,
       list(seconds ORDER BY seconds)[(count(*) * 90 + 99) // 100] AS p90_seconds
FROM route_legs
WHERE origin_city <> '' AND origin_state <> ''
  AND destination_city <> '' AND destination_state <> ''
GROUP BY origin_city, origin_state, destination_city, destination_state
