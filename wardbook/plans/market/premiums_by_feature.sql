-- with: offer_rows, offers
WITH featured AS (
    SELECT DISTINCT ad_id, list_time, region_v2, area_v2, ward, category, price, size, unit_price,
        feature_name, feature_value
    FROM offer_rows UNPIVOT (feature_value FOR feature_name IN (
        property_legal_document, direction, furnishing_sell, house_type, apartment_type, land_type, commercial_type
    ))
)
SELECT category, feature_name, feature_value, count(*) AS offers, median(unit_price / local_median) AS median_ratio
FROM featured
JOIN (SELECT area_v2, category, median(unit_price) AS local_median FROM offers GROUP BY ALL) USING (area_v2, category)
GROUP BY ALL
