-- Staff who must take the daily health check, per canteen of the largest district, snapshot 20250428.
WITH canteen AS (
    SELECT DISTINCT id, superior_id, status, del_flag FROM canteen_snapshot WHERE dt = '20250428'
),
district AS (
    SELECT superior_id FROM canteen WHERE superior_id IS NOT NULL
    GROUP BY superior_id ORDER BY count(DISTINCT id) DESC, superior_id LIMIT 1
),
active AS (
    SELECT id FROM canteen
    WHERE superior_id = (SELECT superior_id FROM district) AND status = '1' AND del_flag = '0'
)
SELECT catering_id, count(DISTINCT id) AS staff_num
FROM staff_snapshot
WHERE dt = '20250428' AND job IN ('1', '2', '4', '5') AND status = '1' AND del_flag = '0'
  AND catering_id IN (SELECT id FROM active)
GROUP BY catering_id
