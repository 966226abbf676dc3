SELECT product_id, row_no, coalesce(product_name, '') AS product_name,
    coalesce(category, '') AS category, unit_cost, supplier, offered AS inserted,
    count(*) FILTER (offered) OVER (PARTITION BY product_id) - offered::INT AS ignored_rows
FROM (SELECT *, load_date >= DATE '2024-01-01' AS offered FROM src_products)
WHERE unit_cost IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY offered, row_no) = 1
