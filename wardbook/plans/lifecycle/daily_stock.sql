-- Lists every day on which an ad is live, and compares each day with the one before.
WITH live AS (
    SELECT DISTINCT area_v2, category, ad_id, list_time + CAST(unnest(range(30)) AS INT) AS stock_day
    FROM raw_listings
    WHERE ad_id IS NOT NULL
), compared AS (
    SELECT area_v2, category, stock_day, today, yesterday
    FROM (SELECT *, true AS today FROM live)
    FULL JOIN (SELECT * REPLACE (stock_day + 1 AS stock_day), true AS yesterday FROM live)
        USING (area_v2, category, ad_id, stock_day)
), days AS (
    SELECT area_v2, category, CAST(unnest(
        generate_series(min(stock_day), (SELECT max(list_time) FROM raw_listings), INTERVAL 1 DAY)
    ) AS DATE) AS stock_day
    FROM live
    GROUP BY area_v2, category
)
SELECT area_v2, category, stock_day, count(today) AS live_ads,
    count(today) FILTER (yesterday IS NULL) AS entered_ads, count(yesterday) FILTER (today IS NULL) AS expired_ads
FROM days LEFT JOIN compared USING (area_v2, category, stock_day)
GROUP BY ALL
