-- District food-sample headline per business day (UTC+8), staff mapped with snapshot 20250428.
WITH rec AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS v FROM sample_cdc
),
kept AS (
    SELECT json_extract_string(v, '$.after.id') AS id,
           json_extract_string(v, '$.after.person_id') AS person_id,
           json_extract_string(v, '$.after.servings') AS servings_text,
           date_trunc('second', timezone('UTC', TRY_CAST(json_extract_string(v, '$.after.start_date') AS TIMESTAMPTZ))) AS start_ts,
           date_trunc('second', timezone('UTC', TRY_CAST(json_extract_string(v, '$.after.end_date') AS TIMESTAMPTZ))) AS end_ts,
           date_trunc('second', timezone('UTC', TRY_CAST(json_extract_string(v, '$.after.modify_date') AS TIMESTAMPTZ))) AS modify_ts
    FROM rec
    WHERE json_extract_string(v, '$.op') = 'u' AND json_type(v, '$.after') = 'OBJECT'
      AND json_extract_string(v, '$.after.del_flag') = '0' AND json_extract_string(v, '$.after.status') = '2'
),
facts AS (
    SELECT DISTINCT id, person_id, CAST(servings_text AS INTEGER) AS servings, start_ts, end_ts, modify_ts,
           CAST(modify_ts + INTERVAL 8 HOUR AS DATE) AS biz_date
    FROM kept
    WHERE regexp_full_match(servings_text, '-?[0-9]+') AND modify_ts IS NOT NULL
),
staff_org AS (
    SELECT DISTINCT s.id
    FROM staff_snapshot s JOIN restaurant_info_snapshot r ON s.catering_id = r.restaurant_id
    WHERE s.dt = '20250428' AND r.dt = '20250428' AND r.organ_no IS NOT NULL
),
scoped AS (
    SELECT * FROM facts WHERE person_id IN (SELECT id FROM staff_org)
),
servings AS (
    SELECT biz_date, sum(servings) AS sampleNum
    FROM (SELECT DISTINCT biz_date, id, servings, person_id FROM scoped) GROUP BY biz_date
),
counts AS (
    SELECT biz_date, count(DISTINCT id) AS getCnt,
           count(DISTINCT CASE WHEN end_ts >= start_ts + INTERVAL 48 HOUR THEN id END) AS compliant
    FROM scoped GROUP BY biz_date
)
SELECT c.biz_date, s.sampleNum, c.getCnt, round(c.compliant::DOUBLE / c.getCnt * 100, 2) AS standardRate
FROM counts c JOIN servings s USING (biz_date)
WHERE round(c.compliant::DOUBLE / c.getCnt * 100, 2) <= 100
