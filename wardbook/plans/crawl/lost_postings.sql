-- Postings that were seen, lie on or before the raw table's last day, and aren't in it.
WITH seen AS (
    SELECT ad_id, DATE '1970-01-01' + CAST(floor(list_time / 86400000) AS INT) AS list_time, sighting_id, fetched_at
    FROM ad_sightings
    WHERE ad_id IS NOT NULL AND list_time BETWEEN -62135596800000 AND 253402300799999
)
SELECT ad_id, list_time, count(DISTINCT sighting_id) AS sightings, min(fetched_at) AS first_seen,
    ad_id IN (SELECT ad_id FROM raw_listings WHERE ad_id IS NOT NULL) AS ad_known
FROM seen ANTI JOIN raw_listings USING (ad_id, list_time)
WHERE list_time <= (SELECT max(list_time) FROM raw_listings)
GROUP BY ad_id, list_time
