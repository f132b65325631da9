-- with: readable_pages, page_elements, ad_numbers
-- Broken pages, and the elements of the others that are no usable ads.
SELECT page_id, 0 AS ad_position, area_v2,
    CASE WHEN coalesce(payload, '') = '' THEN 'empty_payload' WHEN document IS NULL THEN 'bad_json'
        ELSE 'no_ads' END AS reason
FROM readable_pages
WHERE ads IS NULL
UNION ALL
SELECT page_id, ad_position, e.area_v2,
    CASE WHEN NOT is_object THEN 'not_object'
        WHEN n.list_time IS NULL THEN 'missing_list_time'
        WHEN n.category IS NULL THEN 'missing_category'
        WHEN n.area IS NULL THEN 'missing_area'
        WHEN n.region IS NULL THEN 'missing_region'
        WHEN n.region_v2 IS NULL THEN 'missing_region_v2'
        WHEN n.area_v2 IS NULL THEN 'missing_area_v2'
        WHEN n.ward IS NULL THEN 'missing_ward' END AS reason
FROM page_elements e LEFT JOIN ad_numbers n USING (page_id, ad_position)
WHERE reason IS NOT NULL
