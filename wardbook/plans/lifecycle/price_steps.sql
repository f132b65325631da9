-- The distinct priced sightings, each with the price of its ad's sighting before.
SELECT *, lag(price) OVER (PARTITION BY ad_id ORDER BY fetched_at, sighting_id) AS previous_price
FROM (SELECT DISTINCT sighting_id, ad_id, fetched_at, price FROM ad_sightings)
WHERE ad_id IS NOT NULL AND isfinite(price) AND price > 0
