WITH $csv
SELECT record_no, field[1]::BIGINT AS order_item_id, field[2]::BIGINT AS order_id,
    field[3]::BIGINT AS product_id, field[4]::INT AS quantity,
    field[5]::DECIMAL(12, 2) AS unit_price, coalesce(field[6], '0')::DECIMAL(4, 2) AS discount,
    field[7]::DECIMAL(12, 2) AS subtotal
FROM csv_accepted
WHERE source_name = 'order_items'
