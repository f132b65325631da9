-- with: offer_rows
-- Each ad by its latest offer with valid coordinates.
SELECT ad_id, category, latitude, longitude, unit_price
FROM offer_rows
WHERE isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
    AND (latitude <> 0 OR longitude <> 0)
QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY (list_time, price, size, latitude, longitude, category) DESC) = 1
