WITH $current,
lines AS (
    SELECT order_id, row_no AS line,
        round(quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount, 0)), 2) AS amount
    FROM src_order_items
),
compared AS (
    SELECT order_id, order_total, count(line) AS item_rows,
        if(count(amount) = count(line), sum(amount), NULL) AS lines_total
    FROM current_orders LEFT JOIN lines USING (order_id)
    GROUP BY ALL
)
SELECT order_id,
    CASE
        WHEN item_rows = 0 THEN 'no_items'
        WHEN lines_total IS NULL THEN 'incomplete_items'
        WHEN order_total IS NULL THEN 'no_total'
        WHEN abs(order_total - lines_total) > 0.01 * item_rows THEN 'mismatch'
    END AS finding,
    item_rows, order_total, lines_total, order_total - lines_total AS difference
FROM compared
WHERE finding IS NOT NULL
