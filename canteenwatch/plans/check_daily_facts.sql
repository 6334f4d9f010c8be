-- Merged check facts: latest insert per id of start-of-shift normal checks (flag 1)
-- and of abnormal checks (flag 2), with the UTC+8 business day of sign_time.
WITH normal AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS v, "partition" AS p, "offset" AS o, "timestamp" AS ts
    FROM normal_check_cdc
),
abnormal AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS v, "partition" AS p, "offset" AS o, "timestamp" AS ts
    FROM abnormal_check_cdc
),
kept AS (
    SELECT '1' AS flag, v, p, o, ts FROM normal
    WHERE json_extract_string(v, '$.op') = 'c' AND json_type(v, '$.after') = 'OBJECT'
      AND json_extract_string(v, '$.after.sign_type') = '1'
    UNION ALL
    SELECT '2' AS flag, v, p, o, ts FROM abnormal
    WHERE json_extract_string(v, '$.op') = 'c' AND json_type(v, '$.after') = 'OBJECT'
),
timed AS (
    SELECT flag, p, o, ts,
           json_extract_string(v, '$.after.id') AS id,
           json_extract_string(v, '$.after.catering_id') AS catering_id,
           json_extract_string(v, '$.after.safeter_id') AS safeter_id,
           CAST(json_extract_string(v, '$.after.sign_time') AS BIGINT) AS sign_ms
    FROM kept
    WHERE regexp_full_match(json_extract_string(v, '$.after.sign_time'), '-?[0-9]+')
)
SELECT flag, id, catering_id, safeter_id, CAST(epoch_ms(sign_ms) AS DATE) AS biz_date
FROM timed
QUALIFY row_number() OVER (PARTITION BY flag, id ORDER BY ts DESC, p DESC, o DESC) = 1
