-- with: all_daily_averages AS daily_averages, storable_averages, storable_house_rows
-- The averages after a load through the recorded mark and a second one, which starts on the first one's last day.
WITH first_run AS (
    SELECT max(list_time) AS mark FROM raw_listings WHERE list_time <= (SELECT max(list_time) FROM warehouse_loads)
), counts AS (
    SELECT region_v2, area_v2, ward, list_time, category, count(*) AS house_rows FROM storable_house_rows GROUP BY ALL
)
SELECT a.*, house_rows,
    CASE WHEN list_time < (FROM first_run) OR (FROM first_run) = (SELECT max(list_time) FROM raw_listings)
        THEN 1 ELSE 2 END AS run_no
FROM storable_averages a JOIN counts USING (region_v2, area_v2, ward, list_time, category)
