-- with: stated_values
-- The rows with a NaN coordinate, located by their location text or else their ward's centre.
SELECT ad_id, list_time, area_v2, ward, other_latitude AS latitude, other_longitude AS longitude, recovered_from
FROM stated_values
WHERE lacks_coordinates
