-- with: ad_numbers
-- The main fields of each ad as numbers; codes lose their fractions.
SELECT page_id, fetched_at, ad_position,
    TRY_CAST(trunc(TRY_CAST(
        COLUMNS(['ad_id', 'list_time', 'category', 'area', 'region', 'region_v2', 'area_v2', 'ward']) AS DECIMAL(38, 18)
    )) AS BIGINT),
    TRY_CAST(COLUMNS(['price', 'price_million_per_m2', 'size', 'latitude', 'longitude', 'rooms']) AS DOUBLE)
FROM ad_numbers
