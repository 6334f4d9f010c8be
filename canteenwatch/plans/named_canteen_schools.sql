-- Canteens whose school has a name, snapshot 20250428.
SELECT DISTINCT c.id, c.school_id, s.name
FROM canteen_snapshot c JOIN school_snapshot s ON c.school_id = s.id
WHERE c.dt = '20250428' AND s.dt = '20250428' AND s.name IS NOT NULL
