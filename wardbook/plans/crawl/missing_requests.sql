-- with: readable_pages, page_elements, crawl_totals
-- The pages that the latest crawl of each listed district must fetch, for the first time or again, to be complete.
WITH latest AS (
    SELECT area_v2, last(crawl_id ORDER BY fetched_at, crawl_id) AS crawl_id FROM listing_pages GROUP BY area_v2
), needed AS (
    SELECT region_v2, area_v2, crawl_id, reported_total,
        unnest(range(0, least(reported_total, 200), 20))::INT AS page_offset,
        page_offset // 20 + 1 AS page_no,
        least(least(reported_total, 200) - page_offset, 20) AS share
    FROM districts LEFT JOIN latest USING (area_v2) LEFT JOIN crawl_totals USING (area_v2, crawl_id)
    WHERE is_complete IS NOT TRUE
), ads AS (
    SELECT p.area_v2, crawl_id, page_no, p.ads IS NOT NULL AS good, integer_id,
        min(page_no) OVER (PARTITION BY p.area_v2, crawl_id, integer_id) AS first_page
    FROM readable_pages p LEFT JOIN page_elements USING (page_id)
    WHERE page_no >= 1
)
SELECT region_v2, area_v2, crawl_id, page_no, page_offset,
    CASE WHEN crawl_id IS NULL THEN 'never_crawled'
        WHEN count(good) = 0 THEN 'not_fetched'
        WHEN NOT bool_or(good) THEN 'broken'
        WHEN count(integer_id) = 0 THEN 'empty'
        WHEN count(DISTINCT integer_id) < share THEN 'short'
        WHEN count(DISTINCT integer_id) FILTER (first_page = page_no) < share THEN 'overlapping'
        WHEN reported_total IS NULL AND page_no = 1 THEN 'no_total' END AS reason
FROM needed LEFT JOIN ads USING (area_v2, crawl_id, page_no)
GROUP BY region_v2, area_v2, crawl_id, page_no, page_offset, share, reported_total
HAVING reason IS NOT NULL
