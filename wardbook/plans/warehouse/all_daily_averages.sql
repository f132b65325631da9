-- with: raw_listings AS listings, cleaned_rows, daily_averages
SELECT * FROM daily_averages
