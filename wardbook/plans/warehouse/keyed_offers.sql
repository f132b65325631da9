-- with: offer_rows
-- Each seller's distinct offers, with places and sellers numbered by their first day and their codes.
WITH facts AS (
    SELECT *, min(list_time) OVER (PARTITION BY region_v2, area_v2, ward) AS place_since,
        min(list_time) OVER (PARTITION BY account_id) AS seller_since
    FROM (SELECT DISTINCT ad_id, list_time, region_v2, area_v2, ward, category, account_id, price, size FROM offer_rows)
)
SELECT facts.* EXCLUDE (place_since, seller_since),
    dense_rank() OVER (ORDER BY place_since, region_v2, area_v2, ward) AS place_key,
    if(account_id IS NULL, 0, dense_rank() OVER (ORDER BY account_id IS NULL, seller_since, account_id)) AS seller_key,
    ward_name
FROM facts
LEFT JOIN (SELECT area_v2, ward, min(ward_name) AS ward_name FROM ward_info GROUP BY ALL) USING (area_v2, ward)
