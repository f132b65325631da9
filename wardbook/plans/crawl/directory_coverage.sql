-- Each district of the directory or the raw table, with its rows, its ads and how stale it is.
SELECT area_v2, d.area_name, d.area_name IS NOT NULL AS in_directory,
    count(list_time) AS row_count, count(DISTINCT ad_id) AS ads, max(list_time) AS last_day,
    CAST((SELECT max(list_time) FROM raw_listings) - max(list_time) AS INT) AS days_behind
FROM districts d FULL JOIN raw_listings USING (area_v2)
GROUP BY 1, 2
