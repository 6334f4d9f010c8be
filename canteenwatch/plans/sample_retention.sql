-- Per collected sample: first business day, longest retention in hours, 48-hour compliance.
WITH facts AS (
    {collected_sample_rows}
)
SELECT id, min(biz_date) AS first_biz_date,
       max(epoch_us(end_date) - epoch_us(start_date)) / 3600000000.0 AS max_hours_kept,
       coalesce(bool_or(end_date >= start_date + INTERVAL 48 HOUR), false) AS compliant
FROM facts GROUP BY id
