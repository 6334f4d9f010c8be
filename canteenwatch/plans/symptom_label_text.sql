-- Symptom label text of each abnormal check: questionnaire keys in ascending order, each looked up in
-- enquiry_item (a missing id stays as itself), every label followed by one space.
WITH rec AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS v, "partition" AS p, "offset" AS o, "timestamp" AS ts
    FROM abnormal_check_cdc
),
latest AS (
    SELECT json_extract_string(v, '$.after.id') AS id,
           json_extract_string(v, '$.after.enquiry_item') AS answers
    FROM rec
    WHERE json_extract_string(v, '$.op') = 'c' AND json_type(v, '$.after') = 'OBJECT'
      AND regexp_full_match(json_extract_string(v, '$.after.sign_time'), '-?[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(v, '$.after.id') ORDER BY ts DESC, p DESC, o DESC) = 1
),
keys AS (
    SELECT id, unnest(list_distinct(json_keys(answers))) AS k
    FROM latest WHERE json_valid(answers) AND json_type(answers) = 'OBJECT'
),
labelled AS (
    SELECT keys.id, keys.k, coalesce(e.title, keys.k) AS label FROM keys LEFT JOIN enquiry_item e ON e.id = keys.k
)
SELECT latest.id, coalesce(string_agg(label || ' ', '' ORDER BY labelled.k), '') AS enquiry_item
FROM latest LEFT JOIN labelled ON latest.id = labelled.id
GROUP BY latest.id
