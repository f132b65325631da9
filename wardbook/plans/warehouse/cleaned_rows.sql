-- The rows of `listings` as the warehouse cleans them. Text to DECIMAL rounds halves away from zero.
SELECT ad_id, region_v2, area_v2, ward, list_time, category,
    coalesce(TRY_CAST((price / 1e9)::VARCHAR AS DECIMAL(38, 3))::DOUBLE, price / 1e9) AS price,
    coalesce(TRY_CAST(price_million_per_m2::VARCHAR AS DECIMAL(38, 2))::DOUBLE, price_million_per_m2)
        AS price_million_per_m2,
    coalesce(TRY_CAST(size::VARCHAR AS DECIMAL(38, 2))::DOUBLE, size) AS size,
    latitude, longitude,
    CASE WHEN list_contains([rooms], 'NaN'::DOUBLE) AND category IN (1030, 1040) THEN 0 ELSE rooms END AS rooms,
    'portal' AS sources
FROM listings
WHERE NOT list_contains([latitude, longitude], 'NaN'::DOUBLE)
