-- with: all_cleaned_rows
-- The distinct cleaned rows with null for NaN and the infinities.
SELECT DISTINCT ad_id, region_v2, area_v2, ward, list_time, category,
    if(isfinite(price), price, NULL) AS price,
    if(isfinite(price_million_per_m2), price_million_per_m2, NULL) AS price_million_per_m2,
    if(isfinite(size), size, NULL) AS size,
    if(isfinite(latitude), latitude, NULL) AS latitude,
    if(isfinite(longitude), longitude, NULL) AS longitude,
    if(isfinite(rooms), rooms, NULL) AS rooms,
    sources
FROM all_cleaned_rows
