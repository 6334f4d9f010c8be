-- Abnormal checks: latest insert per id with its true instant and UTC+8 business day (findings not decoded).
WITH rec AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS v, "partition" AS p, "offset" AS o, "timestamp" AS ts
    FROM abnormal_check_cdc
),
kept AS (
    SELECT p, o, ts,
           json_extract_string(v, '$.after.id') AS id,
           json_extract_string(v, '$.after.catering_id') AS catering_id,
           json_extract_string(v, '$.after.safeter_id') AS safeter_id,
           CAST(json_extract_string(v, '$.after.sign_time') AS BIGINT) AS sign_ms
    FROM rec
    WHERE json_extract_string(v, '$.op') = 'c' AND json_type(v, '$.after') = 'OBJECT'
      AND regexp_full_match(json_extract_string(v, '$.after.sign_time'), '-?[0-9]+')
)
SELECT id, catering_id, safeter_id, epoch_ms(sign_ms) - INTERVAL 8 HOUR AS event_ts,
       CAST(epoch_ms(sign_ms) AS DATE) AS biz_date
FROM kept
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, p DESC, o DESC) = 1
