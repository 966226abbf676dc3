WITH $csv,
last_records AS (
    SELECT source_name, field[1]::BIGINT AS id, arg_max(field, record_no) AS field
    FROM csv_accepted
    GROUP BY ALL
),
dim_customer AS (
    FROM last_records
    WHERE source_name = 'customers'
        AND (field[6] IS NULL OR field[6] IN ('Retail', 'Wholesale', 'Online'))
),
dim_product AS (FROM last_records WHERE source_name = 'products'),
fact AS (
    SELECT i.field[4]::DECIMAL(20, 0) * i.field[5]::DECIMAL(12, 2)
        * (1 - coalesce(i.field[6], '0')::DECIMAL(4, 2)) AS net
    FROM csv_accepted i
    JOIN last_records o ON o.source_name = 'orders' AND o.id = try_cast(i.field[2] AS BIGINT)
    JOIN dim_customer c ON c.id = try_cast(o.field[2] AS BIGINT)
    JOIN dim_product p ON p.id = try_cast(i.field[3] AS BIGINT)
    WHERE i.source_name = 'order_items'
)
SELECT 'fact_sales' AS table_name, count(*) AS row_count, coalesce(sum(net), 0) AS net_revenue
FROM fact
UNION ALL SELECT 'dim_customer', count(*), NULL FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
UNION ALL SELECT 'dim_channel', 3, NULL
UNION ALL
SELECT 'dim_date', count(DISTINCT field[3]), NULL FROM csv_accepted WHERE source_name = 'orders'
