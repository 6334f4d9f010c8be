-- Current abnormal-check reviews: per message key, the last record in offset order decides; an insert, update or snapshot
-- read with a row image sets the row, a delete or a tombstone removes it, damaged values are ignored.
WITH rec AS (
    SELECT DISTINCT "partition" AS p, "offset" AS o, timezone('UTC', "timestamp") AS ts, key,
           CASE WHEN json_valid(value) THEN value END AS v, value IS NULL AS tombstone
    FROM abnormal_check_cdc
),
eff AS (
    SELECT json_extract_string(key, '$.id') AS kid, p, o, ts, v,
           CASE WHEN tombstone THEN false
                WHEN json_extract_string(v, '$.op') IN ('c', 'u', 'r') AND json_type(v, '$.after') = 'OBJECT' THEN true
                WHEN json_extract_string(v, '$.op') = 'd' THEN false END AS upsert
    FROM rec
),
last AS (
    SELECT * FROM eff WHERE upsert IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kid ORDER BY o DESC, p DESC) = 1
)
SELECT json_extract_string(v, '$.after.id') AS id,
       json_extract_string(v, '$.after.catering_id') AS catering_id,
       json_extract_string(v, '$.after.safeter_id') AS safeter_id,
       json_extract_string(v, '$.after.audit') AS audit,
       json_extract_string(v, '$.after.audit_message') AS audit_message,
       o AS last_offset,
       ts AS last_ts
FROM last WHERE upsert
