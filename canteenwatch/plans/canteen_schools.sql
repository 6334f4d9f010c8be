-- Canteen to school id and name, snapshot 20250428, unmapped canteens kept.
SELECT DISTINCT restaurant_id, organ_no, organ_name FROM restaurant_info_snapshot WHERE dt = '20250428'
