WITH $current, $sales,
months AS (
    SELECT category, year, month, year * 12 + month AS serial, sum(net) AS net
    FROM completed_sales
    GROUP BY ALL
)
SELECT m.category, m.year, m.month, m.net AS net_revenue, one.net AS prev_month_revenue,
    twelve.net AS prev_year_revenue,
    100 * (m.net - one.net)::DOUBLE / nullif(one.net, 0) AS mom_growth_pct,
    100 * (m.net - twelve.net)::DOUBLE / nullif(twelve.net, 0) AS yoy_growth_pct
FROM months m
LEFT JOIN months one ON one.category = m.category AND one.serial = m.serial - 1
LEFT JOIN months twelve ON twelve.category = m.category AND twelve.serial = m.serial - 12
