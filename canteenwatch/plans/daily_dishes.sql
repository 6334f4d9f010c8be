-- Distinct dishes with a verified label per day at canteens listed in the snapshot 20250428.
WITH labels AS (
    {verified_label_rows}
)
SELECT biz_date, count(DISTINCT food_id) AS dishes
FROM labels
WHERE catering_id IN (SELECT restaurant_id FROM restaurant_info_snapshot WHERE dt = '20250428')
GROUP BY biz_date
