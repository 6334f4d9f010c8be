-- Per day with any check, the staff who had to check (snapshot 20250428, largest district) and have none.
WITH facts AS (
    {check_daily_facts}
),
canteen AS (
    SELECT DISTINCT id, superior_id, status, del_flag FROM canteen_snapshot WHERE dt = '20250428'
),
district AS (
    SELECT superior_id FROM canteen WHERE superior_id IS NOT NULL
    GROUP BY superior_id ORDER BY count(DISTINCT id) DESC, superior_id LIMIT 1
),
counted AS (
    SELECT DISTINCT id, catering_id FROM staff_snapshot
    WHERE dt = '20250428' AND job IN ('1', '2', '4', '5') AND status = '1' AND del_flag = '0'
      AND catering_id IN (SELECT id FROM canteen WHERE superior_id = (SELECT superior_id FROM district)
                          AND status = '1' AND del_flag = '0')
),
days AS (
    SELECT DISTINCT biz_date FROM facts
)
SELECT d.biz_date, c.id AS staff_id, c.catering_id
FROM days d, counted c
WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.biz_date = d.biz_date AND f.safeter_id = c.id)
