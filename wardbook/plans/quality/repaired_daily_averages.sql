-- with: repaired_house_rows AS cleaned_rows, daily_averages
SELECT * FROM daily_averages
