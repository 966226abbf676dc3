WITH $current, $sales,
compared AS (
    SELECT *, (
        SELECT p.unit_price FROM src_products p
        WHERE p.product_id = sales.product_id AND p.unit_price IS NOT NULL
        ORDER BY p.load_date > order_date, abs(p.load_date - order_date), p.row_no DESC
        LIMIT 1
    ) AS list_price
    FROM sales
)
SELECT product_id, order_date, list_price, count(*) AS sale_rows,
    min(unit_price) AS lowest_price, max(unit_price) AS highest_price,
    sum(quantity::DECIMAL(20, 0) * (unit_price - list_price))::DECIMAL(38, 4) AS gross_over_list
FROM compared
GROUP BY product_id, order_date, list_price
HAVING bool_or(unit_price <> list_price)
