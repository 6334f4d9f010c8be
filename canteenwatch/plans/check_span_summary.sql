-- District check headline over the whole span without a daily reset (snapshot 20250428, largest district).
WITH facts AS (
    {check_daily_facts}
),
org AS (
    SELECT DISTINCT restaurant_id FROM restaurant_info_snapshot WHERE dt = '20250428' AND organ_no IS NOT NULL
),
headcount AS (
    {canteen_headcount}
),
counts AS (
    SELECT count(DISTINCT safeter_id) AS checked, count(DISTINCT CASE WHEN flag = '1' THEN safeter_id END) AS passed
    FROM facts WHERE catering_id IN (SELECT restaurant_id FROM org)
),
rows AS (
    SELECT (SELECT sum(staff_num) FROM headcount) AS staffNum, checked AS checkNum,
           round(checked::DOUBLE / coalesce((SELECT sum(staff_num) FROM headcount), 1) * 100, 2) AS execRate,
           round(passed::DOUBLE / checked * 100, 2) AS passRate
    FROM counts WHERE checked > 0
)
SELECT * FROM rows WHERE NOT (coalesce(execRate > 100, false) OR coalesce(passRate > 100, false))
