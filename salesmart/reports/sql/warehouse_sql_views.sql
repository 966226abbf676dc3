WITH $current, $sales,
view_rows(view_name, revenue) AS (
    SELECT 'kpi_revenue_overview', sum(net) FROM completed_sales
    UNION ALL SELECT 'kpi_monthly_trend', sum(net) FROM completed_sales GROUP BY year, month
    UNION ALL SELECT 'kpi_yoy_growth', sum(net) FROM completed_sales GROUP BY year
    UNION ALL
    SELECT 'kpi_weekend_weekday', sum(net) FROM completed_sales GROUP BY isodow(order_date) > 5
    UNION ALL SELECT 'kpi_channel_revenue', sum(net) FROM completed_sales GROUP BY channel_id
    UNION ALL SELECT 'kpi_category_revenue', sum(net) FROM completed_sales GROUP BY category
    UNION ALL SELECT 'kpi_segment_performance', sum(net) FROM completed_sales GROUP BY segment
    UNION ALL SELECT 'kpi_status_mix', sum(gross) FROM sales GROUP BY status
    UNION ALL (
        SELECT 'kpi_top_products', sum(net) FROM completed_sales
        GROUP BY product_id ORDER BY 2 DESC LIMIT 10
    )
    UNION ALL (
        SELECT 'kpi_top_customers', sum(net) FROM completed_sales
        GROUP BY customer_id ORDER BY 2 DESC LIMIT 10
    )
)
SELECT named.view_name, count(view_rows.view_name) AS row_count, sum(revenue)::DOUBLE AS revenue
FROM unnest([
    'kpi_revenue_overview', 'kpi_monthly_trend', 'kpi_yoy_growth', 'kpi_weekend_weekday',
    'kpi_channel_revenue', 'kpi_category_revenue', 'kpi_segment_performance', 'kpi_status_mix',
    'kpi_top_products', 'kpi_top_customers'
]) AS named(view_name)
LEFT JOIN view_rows ON named.view_name = view_rows.view_name
GROUP BY ALL
