-- Distinct delivery header updates stamped with record time, UTC+8 business day and local time text.
WITH rec AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS v, timezone('UTC', "timestamp") AS ts FROM delivery_cdc
)
SELECT DISTINCT json_extract_string(v, '$.after.id') AS id,
       json_extract_string(v, '$.after.catering_id') AS catering_id,
       json_extract_string(v, '$.after.status') AS status,
       json_extract_string(v, '$.after.accept_time') AS accept_time,
       json_extract_string(v, '$.after.create_time') AS create_time,
       ts AS event_ts, CAST(ts + INTERVAL 8 HOUR AS DATE) AS biz_date,
       strftime(ts + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS event_time_local
FROM rec
WHERE json_extract_string(v, '$.op') = 'u' AND json_type(v, '$.after') = 'OBJECT'
