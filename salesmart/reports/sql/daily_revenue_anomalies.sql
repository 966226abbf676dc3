WITH $current, $sales, $channel_days
SELECT today.*, avg(earlier.net_revenue)::DOUBLE AS expected,
    stddev_samp(earlier.net_revenue) AS spread, (today.net_revenue - expected) / spread AS z_score
FROM channel_days today
JOIN channel_days earlier ON earlier.channel_name = today.channel_name
    AND today.full_date - earlier.full_date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY today.channel_name, today.full_date, today.net_revenue
HAVING count(*) = 8 AND spread > 0 AND abs(z_score) > 3
