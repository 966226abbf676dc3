WITH RECURSIVE uses AS (
    SELECT customer_id, min(customer_id) OVER (
        PARTITION BY translate(
            trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        )
    ) AS first_id
    FROM src_customers
    WHERE contains(email, '@')
),
links(customer_id, other_id) AS (FROM uses UNION SELECT first_id, customer_id FROM uses),
-- Every id travels along the links as far as it meets higher ones, so the lowest reaches all.
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM src_customers
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (customer_id) WHERE origin < other_id
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
