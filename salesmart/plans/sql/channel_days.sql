-- Each channel's completed revenue on every day from the first to the last day of sales.
channel_days AS (
    SELECT channel_name, full_date, coalesce(sum(net), 0) AS net_revenue
    FROM (
        SELECT channel_name, full_date
        FROM (SELECT DISTINCT channel_name FROM completed_sales), (
            SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
                AS full_date
            FROM completed_sales
        )
    )
    LEFT JOIN (SELECT *, order_date AS full_date FROM completed_sales)
        USING (channel_name, full_date)
    GROUP BY ALL
)
