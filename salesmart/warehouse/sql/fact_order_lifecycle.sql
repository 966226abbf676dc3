WITH $current, $sales,
sold AS (
    SELECT order_id, customer_id, order_date, status AS landed_status,
        count(*) AS sale_rows, sum(net) AS net_revenue
    FROM sales
    GROUP BY ALL
),
messages AS (
    SELECT DISTINCT change_id, order_id, status, changed_at
    FROM status_changes
    WHERE status IS NOT NULL AND changed_at IS NOT NULL
),
followed AS (
    SELECT *, coalesce(lag(status) OVER in_order, landed_status) AS earlier_status,
        row_number() OVER in_order AS place
    FROM sold LEFT JOIN messages USING (order_id)
    WINDOW in_order AS (PARTITION BY order_id ORDER BY changed_at, change_id)
)
SELECT order_id, customer_id, order_date, sale_rows, net_revenue,
    coalesce(arg_max(status, place), min(landed_status)) AS current_status,
    count(*) FILTER (status != earlier_status) AS status_moves,
    (min(changed_at) FILTER (status = 'returned'))::DATE AS returned_on,
    (min(changed_at) FILTER (status = 'cancelled'))::DATE AS cancelled_on,
    (returned_on - order_date)::INT AS days_to_return
FROM followed
GROUP BY order_id, customer_id, order_date, sale_rows, net_revenue
