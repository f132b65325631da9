-- with: price_steps
SELECT ad_id, version_no, price, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY ad_id ORDER BY version_no) AS valid_to,
    valid_to IS NULL AS is_current, count(*) AS sightings
FROM (
    SELECT *, CAST(count(*) FILTER (price IS DISTINCT FROM previous_price)
        OVER (PARTITION BY ad_id ORDER BY fetched_at, sighting_id) AS INT) AS version_no
    FROM price_steps
)
GROUP BY ad_id, version_no, price
