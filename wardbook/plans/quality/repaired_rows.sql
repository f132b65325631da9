-- with: stated_values
-- The raw rows with recovered prices and coordinates, and null for a price or size that is still unusable.
SELECT *, price / size / 1e6 AS price_million_per_m2
FROM (
    SELECT ad_id, region_v2, area_v2, ward, list_time, category, rooms,
        if(isfinite(asked) AND asked > 0, asked, NULL) AS price,
        if(isfinite(size) AND size > 0, size, NULL) AS size,
        if(lacks_coordinates, coalesce(other_latitude, latitude), latitude) AS latitude,
        if(lacks_coordinates, coalesce(other_longitude, longitude), longitude) AS longitude
    FROM (SELECT *, if(lacks_price, stated_price, price) AS asked FROM stated_values)
)
