-- The raw rows of the districts and days before the mark that the warehouse never received.
SELECT * FROM raw_listings ANTI JOIN warehouse_loads USING (area_v2, list_time)
WHERE list_time < (SELECT max(list_time) FROM warehouse_loads)
