-- with: readable_pages, page_elements
-- Each crawl's ads through the page at which their count reaches 200 or the reported total.
WITH answers AS (
    SELECT *, (SELECT count(*) FROM page_elements e WHERE e.page_id = p.page_id AND is_object) AS objects
    FROM readable_pages p
    WHERE ads IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crawl_id, area_v2, page_no ORDER BY fetched_at DESC, page_id DESC) = 1
), counted AS (
    SELECT *, sum(objects) OVER (PARTITION BY crawl_id, area_v2 ORDER BY page_no) >= least(total, 200) AS stops
    FROM answers
), taken AS (
    SELECT * FROM counted
    QUALIFY coalesce(page_no <= min(page_no) FILTER (stops) OVER (PARTITION BY crawl_id, area_v2), true)
)
SELECT crawl_id, t.area_v2,
    row_number() OVER (PARTITION BY crawl_id, t.area_v2 ORDER BY page_no, ad_position) AS row_no,
    page_id, page_no, integer_id AS ad_id
FROM taken t JOIN page_elements USING (page_id)
WHERE is_object
