-- District check headline per business day, dimensions at snapshot 20250428 and the largest district.
WITH facts AS (
    {check_daily_facts}
),
org AS (
    SELECT DISTINCT restaurant_id FROM restaurant_info_snapshot WHERE dt = '20250428' AND organ_no IS NOT NULL
),
headcount AS (
    {canteen_headcount}
),
total AS (
    SELECT sum(staff_num) AS staffNum FROM headcount
),
counts AS (
    SELECT biz_date, count(DISTINCT safeter_id) AS checked,
           count(DISTINCT CASE WHEN flag = '1' THEN safeter_id END) AS passed
    FROM facts WHERE catering_id IN (SELECT restaurant_id FROM org)
    GROUP BY biz_date
),
rows AS (
    SELECT c.biz_date, t.staffNum, c.checked AS checkNum,
           round(c.checked::DOUBLE / coalesce(t.staffNum, 1) * 100, 2) AS execRate,
           round(c.passed::DOUBLE / c.checked * 100, 2) AS passRate
    FROM counts c CROSS JOIN total t
)
SELECT * FROM rows WHERE NOT (coalesce(execRate > 100, false) OR coalesce(passRate > 100, false))
