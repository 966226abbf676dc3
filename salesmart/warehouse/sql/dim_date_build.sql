SELECT DISTINCT strftime(order_date, '%Y%m%d')::INT AS date_id, order_date AS full_date,
    day(order_date)::INT AS day, month(order_date)::INT AS month,
    monthname(order_date) AS month_name, quarter(order_date)::INT AS quarter,
    year(order_date)::INT AS year, week(order_date)::INT AS week_of_year,
    dayname(order_date) AS day_of_week, isodow(order_date) >= 6 AS is_weekend
FROM src_orders
WHERE order_date IS NOT NULL
