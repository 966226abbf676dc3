WITH $current, $sales,
buyers AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(net) AS lifetime_value,
        min(order_date) AS first_purchase, max(order_date) AS last_purchase,
        (max(last_purchase) OVER () - last_purchase)::INT AS recency_days
    FROM completed_sales
    GROUP BY customer_id
)
SELECT * EXCLUDE (buyer_count),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // buyer_count)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // buyer_count)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY lifetime_value) - 1) // buyer_count)::INT AS value_score
FROM (SELECT *, count(*) OVER () AS buyer_count FROM buyers)
