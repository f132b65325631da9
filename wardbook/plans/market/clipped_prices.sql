-- with: offers
-- Each step keeps the offers within three deviations, for the markets in which that removes any.
WITH RECURSIVE remaining AS (
    SELECT area_v2, category, unit_price, 0 AS step FROM offers
    UNION ALL
    SELECT area_v2, category, unit_price, step + 1
    FROM (
        SELECT *, abs(ln(unit_price) - avg(ln(unit_price)) OVER market)
            > 3 * stddev_pop(ln(unit_price)) OVER market + 1e-9 AS far
        FROM remaining
        WINDOW market AS (PARTITION BY area_v2, category)
    )
    QUALIFY bool_or(far) OVER (PARTITION BY area_v2, category) AND NOT far
)
SELECT area_v2, category, max(count(*)) OVER market AS offers, count(*) AS kept_offers, step AS rounds,
    avg(unit_price) AS mean_unit_price, min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price
FROM remaining
GROUP BY area_v2, category, step
WINDOW market AS (PARTITION BY area_v2, category)
QUALIFY step = max(step) OVER market
