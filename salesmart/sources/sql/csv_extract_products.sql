WITH $csv
SELECT record_no, field[1]::BIGINT AS product_id, coalesce(field[2], '') AS product_name,
    coalesce(field[3], '') AS category, field[4]::DECIMAL(12, 2) AS unit_price,
    field[5]::DECIMAL(18, 4) AS unit_cost, field[6] AS supplier
FROM csv_accepted
WHERE source_name = 'products'
