-- Published per-school daily check rows, dimensions at snapshot 20250428 and the largest district.
WITH facts AS (
    {check_daily_facts}
),
org AS (
    SELECT DISTINCT restaurant_id, organ_no, organ_name FROM restaurant_info_snapshot WHERE dt = '20250428'
),
headcount AS (
    {canteen_headcount}
),
school_staff AS (
    SELECT o.organ_no, sum(h.staff_num) AS staff_num
    FROM headcount h JOIN org o ON h.catering_id = o.restaurant_id
    WHERE o.organ_no IS NOT NULL GROUP BY o.organ_no
),
names AS (
    SELECT organ_no, max(organ_name) AS organ_name FROM org WHERE organ_no IS NOT NULL GROUP BY organ_no
),
counts AS (
    SELECT f.biz_date, o.organ_no, count(DISTINCT f.safeter_id) AS checked,
           count(DISTINCT CASE WHEN f.flag = '1' THEN f.safeter_id END) AS passed
    FROM facts f JOIN org o ON f.catering_id = o.restaurant_id
    WHERE o.organ_no IS NOT NULL
    GROUP BY f.biz_date, o.organ_no
),
rows AS (
    SELECT c.biz_date, c.organ_no AS id, n.organ_name AS schId, s.staff_num AS staffNum, c.checked AS checkNum,
           c.checked - c.passed AS noPassNum,
           round(c.checked::DOUBLE / s.staff_num * 100, 2) AS execRate,
           CASE WHEN c.passed > 0 THEN round(c.passed::DOUBLE / c.checked * 100, 2) END AS passRate
    FROM counts c LEFT JOIN school_staff s USING (organ_no) LEFT JOIN names n USING (organ_no)
)
SELECT * FROM rows
WHERE execRate IS NOT NULL AND passRate IS NOT NULL AND execRate <= 100 AND passRate <= 100 AND noPassNum >= 0
