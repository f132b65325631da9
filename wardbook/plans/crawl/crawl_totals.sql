-- with: readable_pages, page_elements
-- Per crawl, what the service reported against what was obtained.
SELECT crawl_id, p.area_v2,
    count(DISTINCT p.page_id) AS pages,
    count(*) FILTER (ads IS NULL) AS broken_pages,
    greatest(max(page_no), 0) - count(DISTINCT page_no) FILTER (ads IS NOT NULL AND page_no >= 1) AS missing_pages,
    max(total) FILTER (ads IS NOT NULL) AS reported_total,
    count(e.page_id) AS ads_obtained,
    count(DISTINCT integer_id) AS distinct_ads,
    reported_total IS NOT NULL AND distinct_ads >= least(reported_total, 200) AS is_complete
FROM readable_pages p LEFT JOIN page_elements e ON p.page_id = e.page_id AND is_object
GROUP BY crawl_id, p.area_v2
