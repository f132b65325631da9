-- with: pending_daily_averages
SELECT a.*, ward_name, area_name, region_name, 'portal' AS sources
FROM pending_daily_averages a LEFT JOIN ward_info USING (area_v2, ward)
