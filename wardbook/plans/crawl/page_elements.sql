-- with: readable_pages
-- One row per element of a page's ads, with its id if that is a JSON integer.
SELECT *, coalesce(json_type(ad) = 'OBJECT', false) AS is_object,
    CASE WHEN json_type(ad, '$.ad_id') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(ad ->> '$.ad_id' AS BIGINT) END AS integer_id
FROM (
    SELECT page_id, fetched_at, area_v2, CAST(generate_subscripts(ads, 1) AS INT) AS ad_position, unnest(ads) AS ad
    FROM readable_pages
)
