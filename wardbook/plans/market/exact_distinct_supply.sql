-- The rows, ads and sellers per district and month, with null for "all".
SELECT area_v2, date_trunc('month', list_time)::DATE AS list_month,
    count(*) AS row_count, count(DISTINCT ad_id) AS ads, count(DISTINCT account_id) AS sellers
FROM raw_listings
GROUP BY CUBE (area_v2, list_month)
HAVING row_count > 0
