WITH entries AS (
    SELECT feed, coalesce(sent_at_utc, failed_at_utc) AS ended,
           (feed IN ('trace', 'milestone') AND ended < TIMESTAMP '2025-10-03') IS TRUE AS expired
    FROM delivery_ledger
)
SELECT feed, count(*) FILTER (expired) AS rows_deleted, count(*) FILTER (NOT expired) AS rows_kept,
       min(ended) FILTER (NOT expired) AS oldest_kept_utc,
       (SELECT count(*) FROM entries WHERE expired) AS total_deleted
FROM entries
GROUP BY feed
