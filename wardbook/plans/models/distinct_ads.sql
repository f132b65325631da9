-- Every ad once.
SELECT DISTINCT ad_id FROM raw_listings WHERE ad_id IS NOT NULL
