-- Raw records no fact job can use, per topic: tombstones, damaged values (not a JSON object with a text op)
-- and records that pass their topic's filters but lack a whole-number time or servings or a parseable
-- modify_date.
WITH raw AS (
    SELECT 'normal_check_cdc' AS topic, "partition", "offset", value FROM normal_check_cdc
    UNION ALL SELECT 'abnormal_check_cdc', "partition", "offset", value FROM abnormal_check_cdc
    UNION ALL SELECT 'sample_cdc', "partition", "offset", value FROM sample_cdc
    UNION ALL SELECT 'sample_label_cdc', "partition", "offset", value FROM sample_label_cdc
    UNION ALL SELECT 'delivery_cdc', "partition", "offset", value FROM delivery_cdc
    UNION ALL SELECT 'delivery_line_cdc', "partition", "offset", value FROM delivery_line_cdc
),
rec AS (
    SELECT DISTINCT topic, "partition", "offset", value, CASE WHEN json_valid(value) THEN value END AS v FROM raw
),
fields AS (
    SELECT *, json_extract_string(v, '$.op') AS op, json_type(v, '$.after') = 'OBJECT' AS has_after,
           json_extract_string(v, '$.after.sign_time') AS sign_time,
           json_extract_string(v, '$.after.sign_type') AS sign_type,
           json_extract_string(v, '$.after.servings') AS servings,
           json_extract_string(v, '$.after.status') AS status,
           json_extract_string(v, '$.after.del_flag') AS del_flag,
           TRY_CAST(json_extract_string(v, '$.after.modify_date') AS TIMESTAMPTZ) AS modify_date,
           json_extract_string(v, '$.after.create_date') AS create_date,
           json_extract_string(v, '$.after.catering_id') IS NOT NULL
             AND json_extract_string(v, '$.after.sample_id') IS NOT NULL
             AND json_extract_string(v, '$.after.food_id') IS NOT NULL AS label_ids
    FROM rec
),
classified AS (
    SELECT topic, "partition", "offset", value,
           CASE WHEN value IS NULL THEN 'tombstone'
                WHEN op IS NULL THEN 'malformed'
                WHEN topic = 'normal_check_cdc' AND op = 'c' AND has_after AND sign_type = '1'
                     AND NOT coalesce(regexp_full_match(sign_time, '-?[0-9]+'), false) THEN 'bad_field'
                WHEN topic = 'abnormal_check_cdc' AND op = 'c' AND has_after
                     AND NOT coalesce(regexp_full_match(sign_time, '-?[0-9]+'), false) THEN 'bad_field'
                WHEN topic = 'sample_cdc' AND op = 'u' AND has_after AND del_flag = '0' AND status = '2'
                     AND (NOT coalesce(regexp_full_match(servings, '-?[0-9]+'), false) OR modify_date IS NULL)
                     THEN 'bad_field'
                WHEN topic = 'sample_label_cdc' AND op IN ('c', 'u') AND has_after AND label_ids AND status = '2'
                     AND NOT coalesce(regexp_full_match(create_date, '-?[0-9]+'), false) THEN 'bad_field'
           END AS reason
    FROM fields
)
SELECT topic, "partition", "offset", reason, value FROM classified WHERE reason IS NOT NULL
