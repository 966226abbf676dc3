SELECT customer_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
    nullif(email, '') AS email, nullif(city, '') AS city, nullif(segment, '') AS segment,
    registered_at
FROM src_customers
