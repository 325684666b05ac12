store_id,
       count(*) AS total_budgets,
       count(*) FILTER (WHERE state = 'approved') AS approved_budgets,
       count(*) FILTER (WHERE state IN ('rejected', 'cancelled', 'canceled')) AS rejected_cancelled_budgets,
       CAST(sum(CASE WHEN state = 'approved' THEN price ELSE 0 END) AS DECIMAL(28,2)) AS total_revenue,
       CASE WHEN count(*) > 1 THEN
           CAST(epoch_us(max(registration_time)) - epoch_us(min(registration_time)) AS DOUBLE)
           / CAST(count(*) - 1 AS DOUBLE) / 1000000.0 END AS avg_time_between_orders,
       max(distance) AS max_distance, avg(distance) AS avg_distance, min(distance) AS min_distance
