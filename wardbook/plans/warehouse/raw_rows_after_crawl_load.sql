-- with: typed_ads AS ads, usable_ads
-- The raw table with the landed ads of later days.
SELECT * FROM raw_listings
UNION ALL BY NAME
SELECT * FROM usable_ads WHERE coalesce(list_time > (SELECT max(list_time) FROM raw_listings), true)
