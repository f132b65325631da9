-- Stretches of an ad's sightings with no gap of more than 168 hours.
WITH gaps AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY ad_id ORDER BY fetched_at, sighting_id)
        + INTERVAL 168 HOURS AS returns
    FROM (SELECT DISTINCT sighting_id, ad_id, fetched_at, list_time, price FROM ad_sightings WHERE ad_id IS NOT NULL)
)
SELECT ad_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS sightings,
    count(DISTINCT list_time) AS postings,
    last(price ORDER BY fetched_at, sighting_id) FILTER (isfinite(price) AND price > 0) AS last_price
FROM (SELECT *, count(*) FILTER (returns) OVER (PARTITION BY ad_id ORDER BY fetched_at, sighting_id) AS spell FROM gaps)
GROUP BY ad_id, spell
