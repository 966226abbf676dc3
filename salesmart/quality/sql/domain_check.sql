WITH customer_rows AS (
    SELECT *, row_no = max(row_no) OVER (PARTITION BY customer_id) AS is_current FROM src_customers
),
order_rows AS (
    SELECT *, row_no = max(row_no) OVER (PARTITION BY order_id) AS is_current FROM src_orders
)
SELECT column_name, bad_value, count(*) AS source_rows, count(*) FILTER (is_current) AS current_rows
FROM (
    SELECT 'segment' AS column_name, segment AS bad_value, is_current
        FROM customer_rows WHERE segment NOT IN ('Retail', 'Wholesale', 'Online')
    UNION ALL SELECT 'status', status, is_current
        FROM order_rows WHERE status NOT IN ('completed', 'returned', 'cancelled')
    UNION ALL SELECT 'channel', channel, is_current
        FROM order_rows WHERE channel NOT IN ('online', 'mobile_app', 'store')
)
GROUP BY ALL
