-- For each row of `cutoffs`, the sales that follow from the rows delivered before that day.
sales_by_cutoff AS (
    SELECT cutoff, i.row_no, i.order_item_id, i.order_id, o.order_date, o.status,
        year(o.order_date)::INT AS year,
        month(o.order_date)::INT AS month,
        i.quantity::DECIMAL(20, 0) * i.unit_price * (1 - coalesce(i.discount, 0)) AS net,
        net - i.quantity::DECIMAL(20, 0) * p.unit_cost AS margin
    FROM (FROM src_order_items JOIN cutoffs ON load_date < cutoff) i
    JOIN (
        FROM src_orders JOIN cutoffs ON load_date < cutoff
        QUALIFY row_no = max(row_no) OVER (PARTITION BY cutoff, order_id)
    ) o USING (cutoff, order_id)
    JOIN (
        FROM src_customers JOIN cutoffs ON load_date < cutoff
        QUALIFY row_no = max(row_no) OVER (PARTITION BY cutoff, customer_id)
    ) c USING (cutoff, customer_id)
    JOIN (
        FROM src_products JOIN cutoffs ON load_date < cutoff
        QUALIFY row_no = max(row_no) OVER (PARTITION BY cutoff, product_id)
    ) p USING (cutoff, product_id)
    WHERE (c.segment IS NULL OR c.segment IN ('Retail', 'Wholesale', 'Online'))
        AND o.order_date IS NOT NULL AND p.unit_cost IS NOT NULL
        AND i.quantity IS NOT NULL AND i.unit_price IS NOT NULL
)
