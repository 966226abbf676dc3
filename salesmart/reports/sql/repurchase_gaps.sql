WITH $current, $sales,
gaps AS (
    SELECT segment, customer_id,
        order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT segment, customer_id, order_date FROM completed_sales)
)
SELECT segment, count(DISTINCT customer_id) AS total_customers,
    count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_customers,
    count(gap) AS gap_count, avg(gap) AS mean_gap_days,
    list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2]::INT AS median_gap_days,
    avg((gap <= 30)::INT) AS share_within_30
FROM gaps
GROUP BY segment
