-- with: all_house_rows AS cleaned_rows, daily_averages
-- The daily figures with repeated rows counted once.
SELECT * FROM daily_averages
