-- Earlier line counts per day, deleted deliveries ignored: lines of started deliveries at listed canteens,
-- and goods names of accepted deliveries at mapped canteens whose recorded and received quantity texts match.
WITH headers AS (
    SELECT * FROM ({delivery_header_rows}) WHERE id NOT IN (SELECT id FROM ({removed_deliveries}))
),
lrec AS (
    SELECT CASE WHEN json_valid(value) THEN value END AS v, timezone('UTC', "timestamp") AS ts FROM delivery_line_cdc
),
lines AS (
    SELECT DISTINCT json_extract_string(v, '$.after.id') AS id,
           json_extract_string(v, '$.after.distribution_id') AS distribution_id,
           json_extract_string(v, '$.after.distribution_sku_name') AS name,
           json_extract_string(v, '$.after.valid_result') AS valid_result,
           json_extract_string(v, '$.after.valid_quantity') AS vq,
           json_extract_string(v, '$.after.quantity') AS q,
           CAST(ts + INTERVAL 8 HOUR AS DATE) AS biz_date
    FROM lrec WHERE json_extract_string(v, '$.op') = 'u' AND json_type(v, '$.after') = 'OBJECT'
),
org AS (
    SELECT DISTINCT restaurant_id, organ_no FROM restaurant_info_snapshot WHERE dt = '20250428'
),
started AS (
    SELECT DISTINCT h.biz_date, h.id FROM headers h JOIN org o ON h.catering_id = o.restaurant_id
    WHERE h.status IN ('2', '3')
),
accepted AS (
    SELECT DISTINCT h.biz_date, h.id FROM headers h JOIN org o ON h.catering_id = o.restaurant_id
    WHERE h.status = '3' AND o.organ_no IS NOT NULL
),
total AS (
    SELECT l.biz_date, count(DISTINCT l.id) AS total_lines
    FROM lines l JOIN started s ON l.biz_date = s.biz_date AND l.distribution_id = s.id GROUP BY 1
),
exact AS (
    SELECT l.biz_date, count(DISTINCT l.name) AS exact_names
    FROM lines l JOIN accepted a ON l.biz_date = a.biz_date AND l.distribution_id = a.id
    WHERE l.valid_result = '1' AND l.q = l.vq GROUP BY 1
)
SELECT d.biz_date, coalesce(t.total_lines, 0) AS total_lines, coalesce(e.exact_names, 0) AS exact_names
FROM (SELECT DISTINCT biz_date FROM headers) d LEFT JOIN total t USING (biz_date) LEFT JOIN exact e USING (biz_date)
