WITH $current,
deliveries AS (
    SELECT order_id, min(load_date) AS first_day, max(load_date) AS last_day
    FROM src_orders
    GROUP BY order_id
)
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, count(*) AS total_orders,
    count(*) FILTER (first_day <= order_date + 1) AS within_1d,
    count(*) FILTER (first_day <= order_date + 7) AS within_7d,
    count(*) FILTER (first_day <= order_date + 30) AS within_30d,
    count(*) FILTER (first_day <> last_day) AS came_again,
    max(last_day) AS last_delivery
FROM current_orders JOIN deliveries USING (order_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
