-- with: typed_ads AS ads, usable_ads
-- The last occurrence of each ad and day, from the raw table's last day on, that the table lacks.
SELECT ad_id, list_time, region_v2, area_v2, ward, category, price, size, page_id
FROM usable_ads ANTI JOIN raw_listings USING (ad_id, list_time)
WHERE ad_id IS NOT NULL AND coalesce(list_time >= (SELECT max(list_time) FROM raw_listings), true)
QUALIFY row_number() OVER (PARTITION BY ad_id, list_time ORDER BY fetched_at DESC, page_id DESC, ad_position DESC) = 1
