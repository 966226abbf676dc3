WITH $current, $sales
SELECT status, count(DISTINCT order_id) AS total_orders,
    round((100 * total_orders / sum(total_orders) OVER ())::DECIMAL(38, 9), 2)::DOUBLE
        AS pct_of_orders,
    sum(gross)::DOUBLE AS gross_revenue_at_risk
FROM sales
GROUP BY status
ORDER BY total_orders DESC, status
