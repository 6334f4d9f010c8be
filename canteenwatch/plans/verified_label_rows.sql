-- Verified sample labels: latest kept record per id, true instant and UTC+8 business day of create_date.
WITH rec AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS v, "partition" AS p, "offset" AS o, "timestamp" AS ts
    FROM sample_label_cdc
),
kept AS (
    SELECT p, o, ts,
           json_extract_string(v, '$.after.id') AS id,
           json_extract_string(v, '$.after.catering_id') AS catering_id,
           json_extract_string(v, '$.after.sample_id') AS sample_id,
           json_extract_string(v, '$.after.food_id') AS food_id,
           CAST(json_extract_string(v, '$.after.create_date') AS BIGINT) AS create_ms
    FROM rec
    WHERE json_extract_string(v, '$.op') IN ('c', 'u') AND json_type(v, '$.after') = 'OBJECT'
      AND json_extract_string(v, '$.after.catering_id') IS NOT NULL
      AND json_extract_string(v, '$.after.sample_id') IS NOT NULL
      AND json_extract_string(v, '$.after.food_id') IS NOT NULL
      AND json_extract_string(v, '$.after.status') = '2'
      AND regexp_full_match(json_extract_string(v, '$.after.create_date'), '-?[0-9]+')
)
SELECT id, catering_id, sample_id, food_id, epoch_ms(create_ms) - INTERVAL 8 HOUR AS event_ts,
       CAST(epoch_ms(create_ms) AS DATE) AS biz_date
FROM kept
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, p DESC, o DESC) = 1
