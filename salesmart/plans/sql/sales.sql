-- The item rows that are sales, with all their attributes.
sales AS (
    SELECT i.row_no, i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price,
        coalesce(i.discount, 0.00)::DECIMAL(4, 2) AS discount,
        o.customer_id, o.order_date, o.channel_id, o.channel_name, o.channel_type,
        coalesce(o.status, '') AS status,
        year(o.order_date)::INT AS year,
        month(o.order_date)::INT AS month,
        strftime(o.order_date, '%Y%m%d')::INT AS date_id,
        concat(c.first_name, ' ', c.last_name) AS full_name, c.city, c.segment,
        coalesce(p.product_name, '') AS product_name,
        coalesce(p.category, '') AS category, p.supplier, p.unit_cost,
        (i.quantity::DECIMAL(20, 0) * i.unit_price)::DECIMAL(28, 4) AS gross,
        (gross * (1 - coalesce(i.discount, 0)))::DECIMAL(28, 4) AS net,
        (i.quantity::DECIMAL(20, 0) * p.unit_cost)::DECIMAL(28, 4) AS cogs,
        (net - cogs)::DECIMAL(28, 4) AS margin
    FROM src_order_items i
    JOIN current_orders o USING (order_id)
    JOIN current_customers c USING (customer_id)
    JOIN current_products p USING (product_id)
    WHERE c.segment_ok AND o.order_date IS NOT NULL AND p.unit_cost IS NOT NULL
        AND i.quantity IS NOT NULL AND i.unit_price IS NOT NULL
),
completed_sales AS (SELECT * FROM sales WHERE status = 'completed')
