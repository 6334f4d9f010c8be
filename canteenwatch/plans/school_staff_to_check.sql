-- Staff each school must check per day: canteen headcount summed per school, snapshot 20250428.
WITH headcount AS (
    {canteen_headcount}
)
SELECT r.organ_no, sum(h.staff_num) AS staff_num
FROM headcount h JOIN (SELECT DISTINCT restaurant_id, organ_no FROM restaurant_info_snapshot WHERE dt = '20250428') r
  ON h.catering_id = r.restaurant_id
WHERE r.organ_no IS NOT NULL
GROUP BY r.organ_no
