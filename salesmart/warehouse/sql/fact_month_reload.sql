WITH cutoffs(cutoff) AS (VALUES (DATE '2024-12-01'), (DATE 'infinity')),
$sales_by_cutoff
SELECT year, month, year = 2024 AND month IN (10, 11) AS reloaded, count(*) AS sale_rows,
    count(DISTINCT order_id) AS total_orders,
    coalesce(sum(net) FILTER (status = 'completed'), 0) AS completed_net
FROM sales_by_cutoff
WHERE reloaded = isinf(cutoff)
GROUP BY ALL
