-- Each page with its ads as a list of JSON values, null if the page is broken, and its integer total.
SELECT page_id, crawl_id, fetched_at, area_v2, page_no, payload, document,
    CASE WHEN json_type(document, '$.ads') = 'ARRAY' THEN json_extract(document, '$.ads[*]') END AS ads,
    CASE WHEN json_type(document, '$.total') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(document ->> '$.total' AS BIGINT) END AS total
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM listing_pages)
