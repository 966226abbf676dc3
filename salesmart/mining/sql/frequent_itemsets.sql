WITH RECURSIVE $current, $baskets,
overall AS (SELECT count(DISTINCT order_id) AS basket_count FROM baskets),
-- Each set once per basket that holds it. Only frequent sets are extended.
grown(order_id, products, holders) AS (
    SELECT order_id, [product_id], count(*) OVER (PARTITION BY product_id) FROM baskets
    UNION ALL
    SELECT order_id, list_append(products, product_id),
        count(*) OVER (PARTITION BY products, product_id)
    FROM grown JOIN baskets USING (order_id), overall
    WHERE product_id > products[-1] AND holders >= 5 AND holders * 2000 >= basket_count
)
SELECT DISTINCT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
    holders AS baskets, holders / basket_count AS support
FROM grown, overall
WHERE set_size > 1 AND holders >= 5 AND holders * 2000 >= basket_count
