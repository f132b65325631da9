-- Every district's ads, numbered newest first into pages of 20.
SELECT area_v2, ad_id, max(list_time) AS list_time,
    row_number() OVER (PARTITION BY area_v2 ORDER BY max(list_time) DESC, ad_id) AS row_no,
    (row_no - 1) // 20 + 1 AS page_no,
    (page_no - 1) * 20 AS page_offset,
    row_no <= 200 AS within_cap
FROM raw_listings
WHERE ad_id IS NOT NULL
GROUP BY area_v2, ad_id
