-- The first of the 28 days that end on the raw table's last.
SELECT max(list_time) - 27 FROM raw_listings
