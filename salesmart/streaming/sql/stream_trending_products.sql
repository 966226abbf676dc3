WITH windows AS (
    SELECT load_date + ahead::INT AS window_end, product_id, sum(quantity)::BIGINT AS units,
        count(*) AS item_rows
    FROM src_order_items, range(7) days(ahead)
    WHERE product_id IS NOT NULL AND quantity > 0
    GROUP BY ALL
)
SELECT window_end,
    (row_number() OVER (PARTITION BY window_end ORDER BY units DESC, product_id))::INT
        AS product_rank,
    product_id, units, item_rows
FROM windows
QUALIFY product_rank <= 5
