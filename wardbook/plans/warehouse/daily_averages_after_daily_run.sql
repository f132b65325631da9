-- with: raw_rows_after_crawl_load AS raw_rows, pending_rows AS listings, cleaned_rows, daily_averages
SELECT * FROM daily_averages
