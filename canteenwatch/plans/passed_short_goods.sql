-- Per school and day, goods names that passed inspection but never arrived in full, with the largest shortfall.
WITH headers AS (
    {delivery_header_rows}
),
lines AS (
    {delivery_line_rows}
),
org AS (
    SELECT DISTINCT restaurant_id, organ_no FROM restaurant_info_snapshot WHERE dt = '20250428' AND organ_no IS NOT NULL
),
accepted AS (
    SELECT DISTINCT h.biz_date, o.organ_no, h.id FROM headers h JOIN org o ON h.catering_id = o.restaurant_id
    WHERE h.status = '3'
),
goods AS (
    SELECT a.organ_no, l.* FROM lines l JOIN accepted a ON l.biz_date = a.biz_date AND l.distribution_id = a.id
    WHERE l.distribution_sku_name IS NOT NULL AND l.valid_result = '1'
),
per_name AS (
    SELECT biz_date, organ_no, distribution_sku_name,
           bool_or(coalesce(TRY_CAST(valid_quantity AS DECIMAL(38, 10)) >= TRY_CAST(distribution_quantity AS DECIMAL(38, 10)), false)) AS full_,
           max(TRY_CAST(distribution_quantity AS DECIMAL(38, 10)) - TRY_CAST(valid_quantity AS DECIMAL(38, 10))) AS shortfall
    FROM goods GROUP BY ALL
)
SELECT biz_date, organ_no, distribution_sku_name, CAST(shortfall AS DECIMAL(18, 2)) AS shortfall
FROM per_name WHERE NOT full_
