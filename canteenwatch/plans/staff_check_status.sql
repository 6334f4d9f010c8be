-- Per staff member and day: normal and abnormal checks, first check, passed.
WITH facts AS (
    SELECT flag, id, safeter_id, biz_date, event_ts FROM (
        SELECT '1' AS flag, id, safeter_id, biz_date, event_ts FROM ({normal_check_rows})
        UNION ALL
        SELECT '2' AS flag, id, safeter_id, biz_date, event_ts FROM ({abnormal_check_rows})
    )
)
SELECT biz_date, safeter_id,
       count(DISTINCT CASE WHEN flag = '1' THEN id END) AS normal_checks,
       count(DISTINCT CASE WHEN flag = '2' THEN id END) AS abnormal_checks,
       min(event_ts) AS first_check,
       count(DISTINCT CASE WHEN flag = '1' THEN id END) > 0 AS passed
FROM facts GROUP BY biz_date, safeter_id
