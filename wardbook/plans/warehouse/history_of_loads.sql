-- with: all_daily_averages AS daily_averages, storable_averages
-- The history after a load without the raw table's last day and a load with it.
WITH marks AS (
    SELECT (SELECT coalesce(max(list_time), '-infinity'::DATE) FROM warehouse_loads) AS recorded,
        (SELECT max(list_time) FROM raw_listings) AS last_day,
        (SELECT max(list_time) FROM raw_listings WHERE list_time < (SELECT max(list_time) FROM raw_listings))
            AS day_before
), runs AS (
    SELECT 1 AS run_no, recorded AS since, day_before AS through FROM marks
    UNION ALL
    SELECT 2, greatest(recorded, day_before), last_day FROM marks
)
SELECT run_no, a.*, ward_name, area_name, region_name, 'portal' AS sources
FROM storable_averages a
JOIN runs ON since < through AND list_time BETWEEN since AND through
LEFT JOIN ward_info USING (area_v2, ward)
