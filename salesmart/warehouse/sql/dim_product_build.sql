WITH $current
SELECT product_id, coalesce(product_name, '') AS product_name, coalesce(category, '') AS category,
    unit_cost, supplier
FROM current_products
WHERE unit_cost IS NOT NULL
