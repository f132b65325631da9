-- with: all_cleaned_rows
SELECT DISTINCT * FROM all_cleaned_rows
