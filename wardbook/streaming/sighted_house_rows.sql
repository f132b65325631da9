-- with: ad_sightings AS ads, usable_ads AS listings, cleaned_rows
SELECT DISTINCT * FROM cleaned_rows
