WITH cutoffs(cutoff) AS (VALUES (DATE '2024-07-01'), (DATE 'infinity')),
$sales_by_cutoff
SELECT row_number() OVER (ORDER BY min(cutoff), row_no) AS sale_id, row_no, order_item_id,
    isinf(min(cutoff)) AS is_new
FROM sales_by_cutoff
GROUP BY row_no, order_item_id
QUALIFY isinf(max(cutoff))
