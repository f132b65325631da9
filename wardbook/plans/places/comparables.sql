-- with: located_ads
-- Brute force, for small data only. A kilometre is less than 0.01 degrees of latitude.
SELECT ad_id,
    CAST(row_number() OVER (PARTITION BY ad_id ORDER BY distance_m, comparable_ad_id) AS INT) AS comparable_rank,
    comparable_ad_id, distance_m, comparable_unit_price
FROM (
    SELECT a.ad_id, b.ad_id AS comparable_ad_id, b.unit_price AS comparable_unit_price,
        CAST(round(2 * 6371000 * asin(least(1, sqrt(
            sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
        )))) AS BIGINT) AS distance_m
    FROM located_ads a
    JOIN located_ads b
        ON a.category = b.category AND a.ad_id <> b.ad_id AND b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
)
WHERE distance_m <= 1000
QUALIFY comparable_rank <= 5
