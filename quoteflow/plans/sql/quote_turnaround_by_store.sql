WITH {valid_budgets},
distinct_rows AS (SELECT DISTINCT * FROM valid_budgets),
per_quote AS (
    SELECT store_id,
           min(epoch_us(registration_time)) FILTER (WHERE state = 'created') AS created_us,
           min(epoch_us(registration_time)) FILTER (WHERE state <> 'created') AS decided_us
    FROM distinct_rows
    GROUP BY id, creation_date, consumer_id, store_id, product_id, quantity, price
)
SELECT store_id, count(*) AS decided_quotes,
       avg((decided_us - created_us) / 1000000.0) AS avg_turnaround_seconds,
       max((decided_us - created_us) / 1000000.0) AS max_turnaround_seconds
FROM per_quote
WHERE created_us IS NOT NULL AND decided_us IS NOT NULL
GROUP BY store_id
