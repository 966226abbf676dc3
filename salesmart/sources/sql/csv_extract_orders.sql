WITH $csv
SELECT record_no, field[1]::BIGINT AS order_id, field[2]::BIGINT AS customer_id,
    field[3]::DATE AS order_date, coalesce(field[4], '') AS status, field[5] AS channel,
    field[6] AS payment_method, field[7]::DECIMAL(12, 2) AS order_total
FROM csv_accepted
WHERE source_name = 'orders'
