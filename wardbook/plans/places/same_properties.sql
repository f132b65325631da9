-- Every ad with the smallest ad that a chain of shared signatures leads to.
WITH RECURSIVE members AS (
    SELECT ad_id, projectid, area_v2, ward, category,
        nullif(trim(
            lower(nfc_normalize(COLUMNS(['block', 'unitnumber', 'street_name', 'street_number']))),
            ' ' || chr(160) || chr(9)
        ), ''),
        if(isfinite(size), nullif(size, 0), NULL) AS size,
        if(isfinite(latitude), nullif(latitude, 0), NULL) AS latitude,
        if(isfinite(longitude), nullif(longitude, 0), NULL) AS longitude
    FROM raw_listings
    WHERE ad_id IS NOT NULL
), signatures AS (
    SELECT ad_id, [projectid::VARCHAR, block, unitnumber] AS signature FROM members
    UNION
    SELECT ad_id, [area_v2::VARCHAR, ward::VARCHAR, street_name, street_number, category::VARCHAR, size::VARCHAR]
    FROM members WHERE projectid IS NULL
    UNION
    SELECT ad_id, [latitude::VARCHAR, longitude::VARCHAR, category::VARCHAR, size::VARCHAR]
    FROM members WHERE projectid IS NULL
), links AS (
    SELECT DISTINCT a.ad_id, b.ad_id AS other_id
    FROM signatures a JOIN signatures b USING (signature)
    WHERE list_count(signature) = len(signature)
), reached AS (
    SELECT ad_id, ad_id AS origin FROM members
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (ad_id) WHERE origin < other_id
)
SELECT ad_id, min(origin) AS property_id, count(*) OVER (PARTITION BY min(origin)) AS group_ads
FROM reached
GROUP BY ad_id
