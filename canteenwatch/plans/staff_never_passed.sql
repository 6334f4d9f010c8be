-- Per school and day: staff with a failed check at the school's canteens and no passed check anywhere that day.
WITH facts AS (
    {check_daily_facts}
),
org AS (
    SELECT DISTINCT restaurant_id, organ_no FROM restaurant_info_snapshot WHERE dt = '20250428' AND organ_no IS NOT NULL
),
passed AS (
    SELECT DISTINCT biz_date, safeter_id FROM facts WHERE flag = '1'
)
SELECT f.biz_date, o.organ_no, count(DISTINCT f.safeter_id) AS never_passed
FROM facts f JOIN org o ON f.catering_id = o.restaurant_id
WHERE f.flag = '2' AND NOT EXISTS (
    SELECT 1 FROM passed p WHERE p.biz_date = f.biz_date AND p.safeter_id = f.safeter_id)
GROUP BY f.biz_date, o.organ_no
HAVING count(DISTINCT f.safeter_id) > 0
