-- uses: undelivered_documents, usable_ship_ids
SELECT feed, natural_key, order_id, ship_id, first_ship_id_at,
       date_diff('microsecond', last_updated_utc, first_ship_id_at) / 1e6 AS waited_seconds
FROM undelivered_documents
JOIN (SELECT order_id, min(updated_at_utc) AS first_ship_id_at FROM usable_ship_ids GROUP BY ALL)
    USING (order_id)
WHERE first_ship_id_at > last_updated_utc
