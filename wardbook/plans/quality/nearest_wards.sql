-- with: ward_centres
-- Each sighting without a ward, with the nearest ward of its district.
SELECT sighting_id, ad_id, s.area_v2, c.ward,
    CASE WHEN c.ward IS NOT NULL THEN CAST(round(2 * 6371000 * asin(least(1, sqrt(
        sin(radians(centre_latitude - latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(centre_latitude)) * sin(radians(centre_longitude - longitude) / 2) ** 2
    )))) AS BIGINT) END AS distance_m
FROM ad_sightings s
LEFT JOIN ward_centres c
    ON c.area_v2 = s.area_v2 AND isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
        AND (latitude <> 0 OR longitude <> 0)
WHERE s.ward IS NULL
QUALIFY row_number() OVER (PARTITION BY sighting_id ORDER BY distance_m, c.ward) = 1
