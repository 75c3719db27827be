SELECT route_id, max(trailer_numbers) AS trailer_numbers,
       string_split(max(trailer_numbers), ',')[1] AS first_trailer,
       max(tractor_number) AS tractor_number
FROM stop_events
WHERE route_id IS NOT NULL
GROUP BY route_id
