WITH $csv
SELECT record_no, field[1]::BIGINT AS customer_id, coalesce(field[2], '') AS first_name,
    coalesce(field[3], '') AS last_name, field[4] AS email, field[5] AS city, field[6] AS segment,
    field[7]::DATE AS registered_at
FROM csv_accepted
WHERE source_name = 'customers'
