-- Published per-school daily delivery rows, canteens mapped with snapshot 20250428.
-- TRY_CAST(vq AS DECIMAL(38, 10)) >= TRY_CAST(dq AS DECIMAL(38, 10)) decides whether a passed line arrived in full; false whether an all-short school shows 0.
WITH hrec AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS v, timezone('UTC', "timestamp") AS ts FROM delivery_cdc
),
headers AS (
    SELECT DISTINCT json_extract_string(v, '$.after.id') AS id,
           json_extract_string(v, '$.after.catering_id') AS catering_id,
           json_extract_string(v, '$.after.status') AS status,
           CAST(ts + INTERVAL 8 HOUR AS DATE) AS biz_date
    FROM hrec WHERE json_extract_string(v, '$.op') = 'u' AND json_type(v, '$.after') = 'OBJECT'
),
org AS (
    SELECT DISTINCT restaurant_id, organ_no, organ_name FROM restaurant_info_snapshot
    WHERE dt = '20250428' AND organ_no IS NOT NULL
),
scoped AS (
    SELECT h.*, o.organ_no FROM headers h JOIN org o ON h.catering_id = o.restaurant_id
),
lrec AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS v, timezone('UTC', "timestamp") AS ts FROM delivery_line_cdc
),
lines AS (
    SELECT DISTINCT json_extract_string(v, '$.after.distribution_id') AS distribution_id,
           json_extract_string(v, '$.after.distribution_sku_name') AS name,
           json_extract_string(v, '$.after.valid_result') AS valid_result,
           json_extract_string(v, '$.after.valid_quantity') AS vq,
           json_extract_string(v, '$.after.distribution_quantity') AS dq,
           CAST(ts + INTERVAL 8 HOUR AS DATE) AS biz_date
    FROM lrec WHERE json_extract_string(v, '$.op') = 'u' AND json_type(v, '$.after') = 'OBJECT'
),
accepted AS (
    SELECT DISTINCT biz_date, organ_no, id FROM scoped WHERE status = '3'
),
goods AS (
    SELECT a.organ_no, l.* FROM lines l JOIN accepted a ON l.biz_date = a.biz_date AND l.distribution_id = a.id
    WHERE l.name IS NOT NULL
),
header_counts AS (
    SELECT biz_date, organ_no,
           count(DISTINCT CASE WHEN status IN ('2', '3') THEN id END) AS started,
           count(DISTINCT CASE WHEN status = '3' THEN id END) AS accepted
    FROM scoped GROUP BY biz_date, organ_no
),
goods_counts AS (
    SELECT biz_date, organ_no, count(DISTINCT name) AS inspected,
           count(DISTINCT CASE WHEN valid_result = '1' THEN name END) AS passed,
           count(DISTINCT CASE WHEN valid_result = '1' AND TRY_CAST(vq AS DECIMAL(38, 10)) >= TRY_CAST(dq AS DECIMAL(38, 10)) THEN name END) AS full_
    FROM goods GROUP BY biz_date, organ_no
),
names AS (
    SELECT organ_no, max(organ_name) AS schName FROM org GROUP BY organ_no
),
rates AS (
    SELECT h.biz_date, h.organ_no AS schId, n.schName, h.started,
           coalesce(round(h.accepted::DOUBLE / nullif(h.started, 0) * 100, 2), 0.0) AS executeRate,
           coalesce(round(coalesce(g.passed, 0)::DOUBLE / nullif(g.inspected, 0) * 100, 2), 0.0) AS qualifiedRate,
           CASE WHEN false AND coalesce(g.full_, 0) = 0 THEN 0.0
                ELSE coalesce(round((coalesce(g.passed, 0) - coalesce(g.full_, 0))::DOUBLE
                                    / nullif(g.passed, 0) * 100, 2), 0.0) END AS notStandardRate
    FROM header_counts h LEFT JOIN goods_counts g USING (biz_date, organ_no) LEFT JOIN names n USING (organ_no)
)
SELECT biz_date, schId, schName, executeRate, qualifiedRate, notStandardRate FROM rates
WHERE started > 0 AND executeRate BETWEEN 0 AND 100 AND qualifiedRate BETWEEN 0 AND 100
  AND notStandardRate BETWEEN 0 AND 100
