-- Staff member to the school of their canteen, snapshot 20250428.
SELECT DISTINCT s.id, r.organ_no, r.organ_name
FROM staff_snapshot s JOIN restaurant_info_snapshot r ON s.catering_id = r.restaurant_id
WHERE s.dt = '20250428' AND r.dt = '20250428' AND r.organ_no IS NOT NULL
