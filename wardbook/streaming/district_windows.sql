-- Each distinct sighting counted in the four 24-hour windows that hold it.
SELECT window_start, area_v2, area_name, count(*) AS sightings, count(DISTINCT ad_id) AS ads,
    count(*) FILTER (list_count([list_time, category, area, region, s.region_v2, ward]) < 6) AS incomplete_sightings
FROM (
    SELECT DISTINCT *, time_bucket(INTERVAL 6 HOURS, fetched_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM ad_sightings
    WHERE area_v2 IS NOT NULL
) s LEFT JOIN districts USING (area_v2)
GROUP BY ALL
