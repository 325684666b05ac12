SELECT table_name, CAST(floor(epoch_us(registration_time) / 3600000000) AS INTEGER) AS utc_hour, count(*) AS row_count
FROM (
    SELECT 'order_log' AS table_name, registration_time FROM order_log
    UNION ALL
    SELECT 'budget_log', registration_time FROM budget_log
)
GROUP BY table_name, utc_hour
