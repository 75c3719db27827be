SELECT code AS customer_code, count(*) FILTER (o.customer_code = code) AS order_count,
       count(DISTINCT load_number) FILTER (o.customer_code = code) AS load_count,
       count(*) FILTER (o.customer_code <> code) AS near_miss_count
FROM (VALUES ('ALVOQ'), ('BRUNTIX'), ('CEVARO'), ('NOSUCH')) AS codes(code)
LEFT JOIN freight_orders o ON upper(trim(o.customer_code, ' ')) = code
GROUP BY code
