-- The last row of each id.
current_customers AS (
    SELECT *, segment IS NULL OR segment IN ('Retail', 'Wholesale', 'Online') AS segment_ok
    FROM src_customers
    QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id)
),
current_products AS (
    SELECT * FROM src_products QUALIFY row_no = max(row_no) OVER (PARTITION BY product_id)
),
current_orders AS (
    SELECT *,
        CASE channel WHEN 'mobile_app' THEN 2 WHEN 'store' THEN 3 ELSE 1 END AS channel_id,
        if(channel IN ('mobile_app', 'store'), channel, 'online') AS channel_name,
        if(channel = 'store', 'physical', 'digital') AS channel_type
    FROM src_orders
    QUALIFY row_no = max(row_no) OVER (PARTITION BY order_id)
)
