-- with: offers
WITH months AS (
    SELECT area_v2, category, list_month, count(*) AS offers, quantile_cont(unit_price, 0.25) AS p25,
        quantile_cont(unit_price, 0.5) AS p50, quantile_cont(unit_price, 0.75) AS p75
    FROM offers
    GROUP BY ALL
)
SELECT m.*, m.p50 / b.p50 AS median_ratio
FROM months m
LEFT JOIN months b ON (b.area_v2, b.category) = (m.area_v2, m.category)
    AND b.list_month + INTERVAL 1 MONTH = m.list_month
