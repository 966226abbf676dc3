WITH cutoffs(step, cutoff) AS (
    VALUES (1, DATE '2024-10-01'), (2, DATE '2024-11-01'), (3, DATE '2024-12-01'),
        (4, DATE 'infinity')
),
$sales_by_cutoff,
held AS (FROM sales_by_cutoff JOIN cutoffs USING (cutoff)),
compared AS (
    SELECT step, status, net, margin, now.row_no AS row_now, was.row_no AS row_before
    FROM held now
    FULL JOIN (SELECT step + 1 AS step, row_no FROM held) was USING (step, row_no)
)
SELECT step, count(row_now) AS sale_rows,
    count(row_now) FILTER (row_before IS NULL) AS inserted,
    count(row_before) FILTER (row_now IS NULL) AS deleted,
    coalesce(sum(net) FILTER (status = 'completed'), 0) AS completed_net,
    coalesce(sum(margin) FILTER (status = 'completed'), 0) AS completed_margin
FROM cutoffs LEFT JOIN compared USING (step)
GROUP BY step
