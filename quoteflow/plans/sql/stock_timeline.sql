WITH RECURSIVE {valid_orders}, {allocation}
SELECT product_id,
       strftime(registration_time AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS hour,
       count(*) FILTER (WHERE kind = 1 AND in_stock) AS orders_served,
       count(*) FILTER (WHERE kind = 1 AND NOT in_stock) AS orders_refused,
       CAST(coalesce(sum(CASE WHEN kind = 1 AND in_stock THEN quantity ELSE 0 END), 0) AS BIGINT) AS units_taken,
       count(*) FILTER (WHERE kind = 0) AS restocks,
       arg_max(stock_after, step) AS closing_stock
FROM folded_events
GROUP BY product_id, hour
