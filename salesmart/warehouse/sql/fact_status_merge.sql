WITH $current, $sales,
newest AS (
    SELECT DISTINCT ON (order_id) order_id, status
    FROM status_changes
    WHERE status IS NOT NULL AND changed_at IS NOT NULL
    ORDER BY changed_at DESC, change_id DESC
)
SELECT s.status AS old_status, coalesce(n.status, s.status) AS new_status,
    count(DISTINCT order_id) AS total_orders, count(*) AS sale_rows, sum(net) AS net_revenue
FROM sales s LEFT JOIN newest n USING (order_id)
GROUP BY ALL
