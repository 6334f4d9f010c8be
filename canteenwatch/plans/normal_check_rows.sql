-- Cleaned start-of-shift checks: latest insert per id with its true instant and UTC+8 business day.
WITH rec AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS v, "partition" AS p, "offset" AS o, "timestamp" AS ts
    FROM normal_check_cdc
),
kept AS (
    SELECT p, o, ts,
           json_extract_string(v, '$.after.id') AS id,
           json_extract_string(v, '$.after.catering_id') AS catering_id,
           json_extract_string(v, '$.after.safeter_id') AS safeter_id,
           json_extract_string(v, '$.after.device_no') AS device_no,
           json_extract_string(v, '$.after.sign_time') AS sign_text,
           json_extract_string(v, '$.after.sign_type') AS sign_type,
           json_extract_string(v, '$.after.temperature') AS temperature
    FROM rec
    WHERE json_extract_string(v, '$.op') = 'c' AND json_type(v, '$.after') = 'OBJECT'
      AND json_extract_string(v, '$.after.sign_type') = '1'
      AND regexp_full_match(json_extract_string(v, '$.after.sign_time'), '-?[0-9]+')
)
SELECT id, catering_id, safeter_id, device_no,
       epoch_ms(CAST(sign_text AS BIGINT)) - INTERVAL 8 HOUR AS event_ts,
       CAST(epoch_ms(CAST(sign_text AS BIGINT)) AS DATE) AS biz_date,
       sign_type, coalesce(temperature, '') AS temperature
FROM kept
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, p DESC, o DESC) = 1
