-- Distinct collected sample versions with times truncated to the second and the UTC+8 day of modify_date.
WITH rec AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS v FROM sample_cdc
),
kept AS (
    SELECT json_extract_string(v, '$.after.id') AS id,
           json_extract_string(v, '$.after.person_id') AS person_id,
           json_extract_string(v, '$.after.servings') AS servings_text,
           date_trunc('second', timezone('UTC', TRY_CAST(json_extract_string(v, '$.after.start_date') AS TIMESTAMPTZ))) AS start_date,
           date_trunc('second', timezone('UTC', TRY_CAST(json_extract_string(v, '$.after.end_date') AS TIMESTAMPTZ))) AS end_date,
           date_trunc('second', timezone('UTC', TRY_CAST(json_extract_string(v, '$.after.create_date') AS TIMESTAMPTZ))) AS create_date,
           date_trunc('second', timezone('UTC', TRY_CAST(json_extract_string(v, '$.after.modify_date') AS TIMESTAMPTZ))) AS modify_date
    FROM rec
    WHERE json_extract_string(v, '$.op') = 'u' AND json_type(v, '$.after') = 'OBJECT'
      AND json_extract_string(v, '$.after.del_flag') = '0' AND json_extract_string(v, '$.after.status') = '2'
)
SELECT DISTINCT id, person_id, CAST(servings_text AS INTEGER) AS servings, start_date, end_date, create_date,
       modify_date, CAST(modify_date + INTERVAL 8 HOUR AS DATE) AS biz_date
FROM kept
WHERE regexp_full_match(servings_text, '-?[0-9]+') AND modify_date IS NOT NULL
