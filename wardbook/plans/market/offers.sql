-- with: offer_rows
SELECT DISTINCT ad_id, list_time, region_v2, area_v2, ward, category, price, size, unit_price, list_month
FROM offer_rows
