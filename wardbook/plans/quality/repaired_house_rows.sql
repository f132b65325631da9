-- with: repaired_rows AS listings, cleaned_rows
SELECT DISTINCT * FROM cleaned_rows
