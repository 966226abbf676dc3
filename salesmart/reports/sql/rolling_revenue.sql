WITH $current, $sales, $channel_days
SELECT *,
    sum(net_revenue) OVER (in_channel ROWS 6 PRECEDING) AS net_7d,
    sum(net_revenue) OVER (in_channel ROWS 27 PRECEDING) AS net_28d,
    sum(net_revenue) OVER (PARTITION BY channel_name, year(full_date) ORDER BY full_date) AS net_ytd
FROM channel_days
WINDOW in_channel AS (PARTITION BY channel_name ORDER BY full_date)
