-- with: ward_centres
-- The raw rows with the price and the point that their texts state, and with their ward's centre.
WITH centres AS (
    SELECT * FROM ward_centres
    QUALIFY row_number() OVER (PARTITION BY area_v2, ward ORDER BY centre_latitude, centre_longitude) = 1
)
SELECT *,
    price IS NULL OR list_contains([price], 'NaN'::DOUBLE) AS lacks_price,
    list_contains([latitude, longitude], 'NaN'::DOUBLE) AS lacks_coordinates,
    regexp_extract(
        trim(lower(nfc_normalize(price_string)), ' ' || chr(160) || chr(9)),
        '^([0-9]+(?:\.[0-9]{3})*(?:,[0-9]+)?) *(tỷ|triệu|đ)$',
        ['number', 'unit']
    ) AS shown,
    TRY_CAST(replace(replace(shown['number'], '.', ''), ',', '.')
        || CASE shown['unit'] WHEN 'tỷ' THEN 'e9' WHEN 'triệu' THEN 'e6' ELSE '' END AS DOUBLE) AS stated_price,
    regexp_extract(location, '^ *(-?[0-9]+(?:\.[0-9]+)?) *, *(-?[0-9]+(?:\.[0-9]+)?) *$', ['y', 'x']) AS typed,
    TRY_CAST(typed['y'] AS DOUBLE) AS y,
    TRY_CAST(typed['x'] AS DOUBLE) AS x,
    CASE WHEN abs(y) <= 90 AND abs(x) <= 180 AND (y <> 0 OR x <> 0) THEN 'location'
        WHEN centre_latitude IS NOT NULL THEN 'ward_centre' ELSE 'none' END AS recovered_from,
    if(recovered_from = 'location', y, centre_latitude) AS other_latitude,
    if(recovered_from = 'location', x, centre_longitude) AS other_longitude
FROM raw_listings LEFT JOIN centres USING (area_v2, ward)
