-- The rows of `ads` that have all required fields, dated by their UTC day, with NaN for missing doubles.
SELECT * EXCLUDE (list_time, price, price_million_per_m2, size, latitude, longitude, rooms),
    DATE '1970-01-01' + CAST(floor(list_time / 86400000) AS INT) AS list_time,
    coalesce(COLUMNS(['price', 'price_million_per_m2', 'size', 'latitude', 'longitude', 'rooms']), 'NaN'::DOUBLE)
FROM ads
WHERE COLUMNS(['category', 'area', 'region', 'region_v2', 'area_v2', 'ward']) IS NOT NULL
    AND list_time BETWEEN -62135596800000 AND 253402300799999
