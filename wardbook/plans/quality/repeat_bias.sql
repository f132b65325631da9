-- with: all_cleaned_rows, all_daily_averages, distinct_daily_averages
-- The daily groups that contain repeated rows, with and without the repeats.
SELECT region_v2, area_v2, ward, list_time, category, a.number_list, d.number_list AS number_list_distinct,
    a.average_price, d.average_price AS average_price_distinct
FROM all_daily_averages a
JOIN distinct_daily_averages d USING (region_v2, area_v2, ward, list_time, category)
SEMI JOIN (SELECT * FROM all_cleaned_rows GROUP BY ALL HAVING count(*) > 1)
    USING (region_v2, area_v2, ward, list_time, category)
