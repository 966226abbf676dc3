-- One row per CSV record and declared field, and from those the rejected and the accepted records.
csv_layouts(source_name, field_names) AS (
    VALUES
        ('customers', ['customer_id', 'first_name', 'last_name', 'email', 'city', 'segment',
            'registered_at']),
        ('products', ['product_id', 'product_name', 'category', 'unit_price', 'unit_cost',
            'supplier']),
        ('orders', ['order_id', 'customer_id', 'order_date', 'status', 'channel', 'payment_method',
            'order_total']),
        ('order_items', ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price',
            'discount', 'subtotal'])
),
csv_fields AS (
    SELECT record_no, source_name, record_text, place, field_name,
        NOT regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') AS broken,
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)[place] AS raw,
        nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '') AS content,
        CASE
            WHEN ends_with(field_name, '_id') THEN regexp_full_match(content, ' *\d{1,18} *')
            WHEN field_name = 'quantity' THEN regexp_full_match(content, ' *-?\d{1,9} *')
            WHEN field_name = 'discount' THEN regexp_full_match(content, ' *-?\d{1,2}(\.\d\d?)? *')
            WHEN field_name = 'unit_cost'
                THEN regexp_full_match(content, ' *-?\d{1,10}(\.\d{1,4})? *')
            WHEN field_name IN ('unit_price', 'order_total', 'subtotal')
                THEN regexp_full_match(content, ' *-?\d{1,10}(\.\d\d?)? *')
            WHEN field_name IN ('order_date', 'registered_at')
                THEN regexp_full_match(content, '\d{4}-\d\d-\d\d')
                    AND try_cast(content AS DATE) >= DATE '0001-01-01'
            ELSE true
        END IS TRUE AS well_formed
    FROM csv_records
    JOIN csv_layouts USING (source_name),
        unnest(field_names) WITH ORDINALITY AS declared(field_name, place)
    WHERE record_text NOT IN ('', array_to_string(field_names, ','))
),
csv_rejected AS (
    SELECT record_no, source_name, record_text,
        CASE WHEN broken THEN 'broken_quoting' WHEN content IS NULL THEN 'missing'
            ELSE 'ill_formed' END AS reason,
        if(broken, NULL, field_name) AS field_name
    FROM csv_fields
    WHERE broken OR NOT well_formed AND (
        ends_with(field_name, '_id')
        OR field_name IN ('order_date', 'unit_cost', 'quantity')
        OR field_name = 'unit_price' AND source_name = 'order_items'
        OR field_name = 'discount' AND content IS NOT NULL
    )
    QUALIFY place = min(place) OVER (PARTITION BY record_no)
),
csv_accepted AS (
    SELECT record_no, source_name, list(if(well_formed, content, NULL) ORDER BY place) AS field
    FROM csv_fields ANTI JOIN csv_rejected USING (record_no)
    GROUP BY ALL
)
