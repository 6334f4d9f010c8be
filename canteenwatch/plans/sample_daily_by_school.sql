-- Published per-school daily food-sample rows, staff mapped with snapshot 20250428.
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
    SELECT DISTINCT s.id, r.organ_no, r.organ_name
    FROM (SELECT DISTINCT id, catering_id FROM staff_snapshot WHERE dt = '20250428') s
    JOIN (SELECT DISTINCT restaurant_id, organ_no, organ_name FROM restaurant_info_snapshot WHERE dt = '20250428') r
      ON s.catering_id = r.restaurant_id
    WHERE r.organ_no IS NOT NULL
),
scoped AS (
    SELECT f.*, o.organ_no FROM facts f JOIN staff_org o ON f.person_id = o.id
),
names AS (
    SELECT organ_no, max(organ_name) AS schName FROM staff_org GROUP BY organ_no
),
servings AS (
    SELECT biz_date, organ_no, sum(servings) AS sampleNum
    FROM (SELECT DISTINCT biz_date, organ_no, id, servings, person_id FROM scoped) GROUP BY biz_date, organ_no
),
counts AS (
    SELECT biz_date, organ_no, count(DISTINCT id) AS getCnt,
           count(DISTINCT CASE WHEN end_ts >= start_ts + INTERVAL 48 HOUR THEN id END) AS compliant
    FROM scoped GROUP BY biz_date, organ_no
),
rows AS (
    SELECT c.biz_date, c.organ_no AS schId, n.schName, coalesce(s.sampleNum, 0) AS sampleNum, c.getCnt,
           CASE WHEN c.compliant > 0 THEN round(c.compliant::DOUBLE / c.getCnt * 100, 2) END AS standardRate
    FROM counts c JOIN servings s USING (biz_date, organ_no) LEFT JOIN names n USING (organ_no)
)
SELECT * FROM rows WHERE standardRate IS NOT NULL AND standardRate <= 100
