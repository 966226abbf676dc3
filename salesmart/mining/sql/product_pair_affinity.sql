WITH $current, $baskets,
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holders FROM baskets)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
    a.holders AS baskets_a, b.holders AS baskets_b,
    pair_baskets / baskets_a AS confidence_a_to_b, pair_baskets / baskets_b AS confidence_b_to_a,
    pair_baskets * (SELECT count(DISTINCT order_id) FROM baskets) / (baskets_a * baskets_b) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b
HAVING pair_baskets >= 3
