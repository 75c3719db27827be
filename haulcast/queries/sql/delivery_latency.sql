-- uses: feed_documents
SELECT feed, customer_code, sent_at_utc::DATE AS sent_day, count(*) AS documents,
       list(seconds ORDER BY seconds)[(count(*) * 50 + 99) // 100] AS p50_seconds,
       list(seconds ORDER BY seconds)[(count(*) * 95 + 99) // 100] AS p95_seconds,
       max(seconds) AS max_seconds,
       count(*) FILTER (seconds <= if(feed = 'trace', 900, 3600)) AS within_cadence
FROM (
    SELECT *, date_diff('microsecond', event_time, sent_at_utc) / 1e6 AS seconds
    FROM feed_documents
    JOIN delivery_ledger USING (feed, natural_key)
    JOIN freight_orders USING (order_id)
    WHERE delivery_status = 'sent' AND sent_at_utc IS NOT NULL
)
GROUP BY feed, customer_code, sent_day
