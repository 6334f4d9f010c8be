-- Check facts whose first kept record arrived after the close of their business day (lateness 0).
WITH raw AS (
    SELECT '1' AS flag, CASE WHEN json_valid(value) THEN value END AS v, "timestamp" AS ts FROM normal_check_cdc
    UNION ALL
    SELECT '2' AS flag, CASE WHEN json_valid(value) THEN value END AS v, "timestamp" AS ts FROM abnormal_check_cdc
),
kept AS (
    SELECT flag, json_extract_string(v, '$.after.id') AS id, timezone('UTC', ts) AS ts FROM raw
    WHERE json_extract_string(v, '$.op') = 'c' AND json_type(v, '$.after') = 'OBJECT'
      AND (flag = '2' OR json_extract_string(v, '$.after.sign_type') = '1')
      AND regexp_full_match(json_extract_string(v, '$.after.sign_time'), '-?[0-9]+')
),
arrivals AS (
    SELECT flag, id, min(ts) AS arrived FROM kept GROUP BY flag, id
),
facts AS (
    SELECT '1' AS flag, id, biz_date, event_ts FROM ({normal_check_rows})
    UNION ALL
    SELECT '2' AS flag, id, biz_date, event_ts FROM ({abnormal_check_rows})
),
timed AS (
    SELECT f.flag, f.id, f.biz_date, f.event_ts, a.arrived,
           CAST(f.biz_date + INTERVAL 1 DAY AS TIMESTAMP) - INTERVAL 8 HOUR AS close
    FROM facts f JOIN arrivals a USING (flag, id)
)
SELECT flag, id, biz_date, event_ts, arrived, (epoch_us(arrived) - epoch_us(close)) / 3600000000.0 AS hours_after_close
FROM timed WHERE arrived > close
