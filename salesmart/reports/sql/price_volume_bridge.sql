WITH $current, $sales,
yearly AS (
    SELECT year, category, product_id, sum(quantity) AS units, sum(net) AS net
    FROM completed_sales
    GROUP BY ALL
),
compared AS (
    SELECT year, category, coalesce(now.net, 0) - coalesce(was.net, 0) AS change,
        (now.units > 0 AND was.units > 0) IS TRUE AS steady,
        if(steady, (now.units - was.units) * was.net::DOUBLE / was.units, 0) AS by_volume
    FROM yearly now
    FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM yearly) was
        USING (year, category, product_id)
)
SELECT year, category, sum(change) AS net_change, sum(by_volume) AS volume_effect,
    sum(if(steady, change, 0))::DOUBLE - volume_effect AS price_effect,
    sum(if(steady, 0, change)) AS range_effect
FROM compared
WHERE year IN (SELECT year FROM yearly) AND year - 1 IN (SELECT year FROM yearly)
GROUP BY year, category
