-- The valid centres in the location table.
SELECT area_v2, ward, centre_latitude, centre_longitude
FROM ward_info
WHERE ward IS NOT NULL AND isfinite(centre_latitude + centre_longitude)
    AND abs(centre_latitude) <= 90 AND abs(centre_longitude) <= 180 AND (centre_latitude <> 0 OR centre_longitude <> 0)
