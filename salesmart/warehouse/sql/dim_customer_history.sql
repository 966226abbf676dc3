WITH daily AS (
    FROM src_customers QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id, load_date)
),
openings AS (
    FROM daily
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY load_date)
    QUALIFY row_number() OVER in_time = 1
        OR city IS DISTINCT FROM lag(city) OVER in_time
        OR segment IS DISTINCT FROM lag(segment) OVER in_time
)
SELECT customer_id, (row_number() OVER in_time)::INT AS version_no, city, segment,
    load_date AS valid_from, lead(load_date) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM openings
WINDOW in_time AS (PARTITION BY customer_id ORDER BY load_date)
