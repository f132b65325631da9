-- Renewals, cuts and rises per district, category and month.
WITH days AS (
    SELECT area_v2, category, list_time, min(price) AS lowest,
        lag(min(price)) OVER (PARTITION BY ad_id, area_v2, category ORDER BY list_time) AS previous
    FROM raw_listings
    WHERE ad_id IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY ad_id, area_v2, category, list_time
)
SELECT area_v2, category, CAST(date_trunc('month', list_time) AS DATE) AS list_month, count(*) AS renewals,
    count(*) FILTER (lowest < previous) AS cuts, count(*) FILTER (lowest > previous) AS rises,
    median((previous - lowest) / previous) FILTER (lowest < previous) AS median_cut
FROM days
WHERE previous IS NOT NULL
GROUP BY ALL
