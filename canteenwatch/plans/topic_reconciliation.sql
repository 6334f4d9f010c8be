-- Per raw topic: stored rows, distinct records and messages, tombstones, damaged values and clean facts.
WITH raw AS (
    SELECT 'normal_check_cdc' AS topic, "partition", "offset", key, value, "timestamp" FROM normal_check_cdc
    UNION ALL SELECT 'abnormal_check_cdc', "partition", "offset", key, value, "timestamp" FROM abnormal_check_cdc
    UNION ALL SELECT 'sample_cdc', "partition", "offset", key, value, "timestamp" FROM sample_cdc
    UNION ALL SELECT 'sample_label_cdc', "partition", "offset", key, value, "timestamp" FROM sample_label_cdc
    UNION ALL SELECT 'delivery_cdc', "partition", "offset", key, value, "timestamp" FROM delivery_cdc
    UNION ALL SELECT 'delivery_line_cdc', "partition", "offset", key, value, "timestamp" FROM delivery_line_cdc
),
records AS (
    SELECT DISTINCT topic, "partition", "offset", value FROM raw
),
record_counts AS (
    SELECT topic, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS tombstones,
           count(*) FILTER (WHERE value IS NOT NULL AND json_extract_string(CASE WHEN json_valid(value) THEN value END, '$.op') IS NULL) AS malformed
    FROM records GROUP BY topic
),
message_counts AS (
    SELECT topic, count(*) AS messages FROM (SELECT DISTINCT topic, "partition", key, value, "timestamp" FROM raw) GROUP BY topic
),
row_counts AS (
    SELECT topic, count(*) AS "rows" FROM raw GROUP BY topic
),
fact_counts AS (
    SELECT 'normal_check_cdc' AS topic, count(*) AS facts FROM ({normal_check_rows})
    UNION ALL SELECT 'abnormal_check_cdc', count(*) FROM ({abnormal_check_rows})
    UNION ALL SELECT 'sample_cdc', count(*) FROM ({collected_sample_rows})
    UNION ALL SELECT 'sample_label_cdc', count(*) FROM ({verified_label_rows})
    UNION ALL SELECT 'delivery_cdc', count(*) FROM ({delivery_header_rows})
    UNION ALL SELECT 'delivery_line_cdc', count(*) FROM ({delivery_line_rows})
)
SELECT topic, "rows", records, messages, tombstones, malformed, facts
FROM row_counts JOIN record_counts USING (topic) JOIN message_counts USING (topic) JOIN fact_counts USING (topic)
