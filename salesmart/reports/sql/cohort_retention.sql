WITH $current, $sales,
members AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM completed_sales
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    sum(net) AS net_revenue,
    (sum(net_revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size
        AS cumulative_net_per_customer
FROM completed_sales JOIN members USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
