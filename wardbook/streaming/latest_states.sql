-- Each ad's latest sighting, and when it was first seen.
SELECT ad_id, sighting_id, min(fetched_at) OVER (PARTITION BY ad_id) AS first_seen, fetched_at AS last_seen,
    state, area_v2, ward, category, price, size
FROM ad_sightings
WHERE ad_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY fetched_at DESC, sighting_id DESC) = 1
