-- with: typed_ads AS ads, usable_ads
SELECT page_id, ad_position, ad_id, region_v2, area_v2, ward, list_time, category,
    price, price_million_per_m2, size, latitude, longitude, rooms
FROM usable_ads
