WITH $current
SELECT customer_id, coalesce(first_name, '') AS first_name, coalesce(last_name, '') AS last_name,
    concat(first_name, ' ', last_name) AS full_name, email, city, segment
FROM current_customers
WHERE segment_ok
