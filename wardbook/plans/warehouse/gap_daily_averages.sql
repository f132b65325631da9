-- with: gap_rows AS listings, cleaned_rows, daily_averages
SELECT * FROM daily_averages
