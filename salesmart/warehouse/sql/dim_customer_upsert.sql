WITH last_rows AS (
    SELECT customer_id, load_date >= DATE '2024-01-01' AS delivered,
        arg_max(
            {
                first_name: coalesce(first_name, ''),
                last_name: coalesce(last_name, ''),
                full_name: concat(first_name, ' ', last_name),
                email: email,
                city: city,
                segment: segment
            },
            row_no
        ) AS content
    FROM src_customers
    WHERE segment IS NULL OR segment IN ('Retail', 'Wholesale', 'Online')
    GROUP BY ALL
)
SELECT customer_id, unnest(coalesce(later.content, earlier.content)),
    CASE
        WHEN earlier.content IS NULL THEN 'inserted'
        WHEN coalesce(later.content, earlier.content) IS DISTINCT FROM earlier.content
            THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM (FROM last_rows WHERE NOT delivered) earlier
FULL JOIN (FROM last_rows WHERE delivered) later USING (customer_id)
