-- Delivery ids removed at the source, with the earliest delete record time.
WITH rec AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS v, timezone('UTC', "timestamp") AS ts FROM delivery_cdc
)
SELECT json_extract_string(v, '$.before.id') AS id, min(ts) AS deleted_ts
FROM rec
WHERE json_extract_string(v, '$.op') = 'd' AND json_type(v, '$.before') = 'OBJECT'
  AND json_extract_string(v, '$.before.id') IS NOT NULL
GROUP BY 1
