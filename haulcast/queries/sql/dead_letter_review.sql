WITH rejected AS (
    SELECT *, json_extract(try_cast(response_body AS JSON), '$.errors[*]') AS listed
    FROM delivery_ledger
    WHERE delivery_status = 'failed_permanently'
), errors AS (
    SELECT *, unnest(if(list_bool_and([json_type(e) = 'OBJECT' FOR e IN listed]), listed,
                        ['{}'::JSON])) AS item
    FROM rejected
)
SELECT feed, response_code, item ->> 'code' AS error_code, item ->> 'field' AS error_field,
       count(DISTINCT natural_key) AS entry_count, min(failed_at_utc) AS first_failed_utc,
       max(failed_at_utc) AS last_failed_utc
FROM errors
GROUP BY ALL
