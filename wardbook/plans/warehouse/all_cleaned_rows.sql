-- with: raw_listings AS listings, cleaned_rows
SELECT * FROM cleaned_rows
