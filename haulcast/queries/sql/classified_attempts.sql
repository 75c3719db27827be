SELECT DISTINCT *,
       CASE WHEN response_code // 100 = 2 THEN 'sent'
            WHEN response_code IS NULL OR response_code // 100 IN (3, 5)
                 OR response_code IN (408, 425, 429) THEN 'failed_transient'
            ELSE 'failed_permanently' END AS delivery_status
FROM delivery_attempts
