WITH cutoffs(cutoff) AS (VALUES (DATE '2024-07-01'), (DATE 'infinity')),
$sales_by_cutoff,
compared AS (
    SELECT year, month, order_id, sum(net) FILTER (isfinite(cutoff)) AS was,
        sum(net) FILTER (isinf(cutoff)) AS now
    FROM sales_by_cutoff
    WHERE status = 'completed' AND order_date < DATE '2024-07-01'
    GROUP BY ALL
)
SELECT year, month, coalesce(sum(was), 0) AS net_before, coalesce(sum(now), 0) AS net_after,
    net_after - net_before AS net_change, count(*) FILTER (was IS NULL) AS orders_gained,
    count(*) FILTER (now IS NULL) AS orders_lost
FROM compared
GROUP BY year, month
