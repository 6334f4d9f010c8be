-- Distinct delivery line updates stamped with record time, UTC+8 business day and local time text.
WITH rec AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS v, timezone('UTC', "timestamp") AS ts FROM delivery_line_cdc
)
SELECT DISTINCT json_extract_string(v, '$.after.id') AS id,
       json_extract_string(v, '$.after.distribution_id') AS distribution_id,
       json_extract_string(v, '$.after.distribution_sku_name') AS distribution_sku_name,
       json_extract_string(v, '$.after.valid_result') AS valid_result,
       json_extract_string(v, '$.after.valid_quantity') AS valid_quantity,
       json_extract_string(v, '$.after.distribution_quantity') AS distribution_quantity,
       ts AS event_ts, CAST(ts + INTERVAL 8 HOUR AS DATE) AS biz_date,
       strftime(ts + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS event_time_local
FROM rec
WHERE json_extract_string(v, '$.op') = 'u' AND json_type(v, '$.after') = 'OBJECT'
