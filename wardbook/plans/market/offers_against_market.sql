-- with: offers
WITH market AS (
    SELECT area_v2, ward, category, list_time AS market_day, count(*) AS market_offers,
        avg(unit_price) AS market_unit_price
    FROM offers
    GROUP BY ALL
)
SELECT o.* EXCLUDE (unit_price, list_month), market_day, market_offers, market_unit_price,
    unit_price / market_unit_price AS price_ratio
FROM offers o
ASOF LEFT JOIN market m ON o.area_v2 = m.area_v2 AND o.ward = m.ward AND o.category = m.category
    AND list_time > market_day
