-- with: raw_listings AS raw_rows, pending_rows AS listings, cleaned_rows
SELECT DISTINCT * FROM cleaned_rows
