-- Raw-check records a job restarted at 2025-04-20 04:00 UTC replays: per partition, every record from the
-- first offset whose time is at or after local midnight of the day before (2025-04-18 16:00 UTC).
WITH rec AS (
    SELECT DISTINCT "partition", "offset", timezone('UTC', "timestamp") AS ts, key, value FROM normal_check_cdc
),
first AS (
    SELECT "partition", min("offset") AS first_offset FROM rec
    WHERE ts >= TIMESTAMP '2025-04-18 16:00:00' GROUP BY "partition"
)
SELECT r."partition", r."offset", r.ts AS "timestamp", r.key, r.value
FROM rec r JOIN first f ON r."partition" = f."partition" AND r."offset" >= f.first_offset
