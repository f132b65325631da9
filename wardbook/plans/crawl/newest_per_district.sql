-- with: district_pages
SELECT area_v2, ad_id, list_time, CAST(row_no AS INT) AS row_no FROM district_pages WHERE within_cap
