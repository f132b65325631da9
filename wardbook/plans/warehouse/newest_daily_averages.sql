-- with: all_daily_averages
SELECT CAST(row_number() OVER (ORDER BY list_time DESC, region_v2, area_v2, ward, category) AS INT) AS row_no, *
FROM all_daily_averages
QUALIFY row_no <= 20
