WITH $current, $sales,
purchases AS (SELECT DISTINCT customer_id, order_date FROM completed_sales),
days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS full_date
    FROM purchases
)
SELECT full_date, count(DISTINCT customer_id) FILTER (order_date = full_date) AS buyers,
    count(DISTINCT customer_id) FILTER (order_date > full_date - 30) AS active_30d,
    count(DISTINCT customer_id) AS active_365d
FROM days LEFT JOIN purchases ON order_date BETWEEN full_date - 364 AND full_date
GROUP BY full_date
