-- with: offers
WITH days AS (
    SELECT area_v2, category,
        CAST(unnest(generate_series(min(list_time), max(list_time), INTERVAL 1 DAY)) AS DATE) AS trend_day
    FROM offers
    GROUP BY area_v2, category
)
SELECT d.area_v2, d.category, trend_day,
    count(*) FILTER (list_time = trend_day) AS offers_1d,
    count(*) FILTER (list_time > trend_day - 7) AS offers_7d,
    count(list_time) AS offers_28d,
    avg(unit_price) FILTER (list_time > trend_day - 7) AS mean_unit_price_7d,
    median(unit_price) AS median_unit_price_28d
FROM days d
LEFT JOIN offers o ON o.area_v2 = d.area_v2 AND o.category = d.category
    AND list_time BETWEEN trend_day - 27 AND trend_day
GROUP BY ALL
