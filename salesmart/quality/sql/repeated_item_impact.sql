WITH $current, $sales,
last_rows AS (SELECT order_item_id, max(row_no) AS last_row_no FROM src_order_items GROUP BY ALL)
SELECT year, month, count(*) AS sale_rows, sum(net) AS net_revenue,
    count(*) FILTER (row_no < last_row_no) AS surplus_rows,
    coalesce(sum(net) FILTER (row_no < last_row_no), 0) AS surplus_net,
    100 * surplus_net::DOUBLE / nullif(net_revenue - surplus_net, 0) AS overstated_pct
FROM completed_sales JOIN last_rows USING (order_item_id)
GROUP BY year, month
