WITH lines AS (
    SELECT DISTINCT log_id,
           if(json_type(try_cast(log_line AS JSON)) = 'OBJECT', log_line, NULL) AS line
    FROM job_logs
)
SELECT log_id, line IS NULL AS is_malformed, line ->> 'feed' AS feed,
       timezone('UTC', try_cast(line ->> 'run_started' AS TIMESTAMPTZ)) AS run_started_utc,
       timezone('UTC', try_cast(line ->> 'timestamp' AS TIMESTAMPTZ)) AS logged_at_utc,
       line ->> 'event' AS event_name, line ->> 'level' AS log_level,
       line ->> 'natural_key' AS natural_key, line ->> 'status' AS delivery_status,
       try_cast(line ->> 'response_code' AS INT) AS response_code,
       try_cast(line ->> 'attempts' AS INT) AS attempts
FROM lines
