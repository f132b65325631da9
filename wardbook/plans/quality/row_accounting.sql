-- with: all_house_rows
-- What becomes of each day's raw rows on their way into table house.
WITH read AS (
    SELECT list_time, count(*) AS rows_read, count(*) FILTER (dropped) AS dropped_rows,
        count(*) FILTER (NOT dropped AND list_contains([rooms], 'NaN'::DOUBLE) AND category IN (1030, 1040))
            AS rooms_filled,
        count(*) FILTER (NOT dropped AND ad_id IS NULL) AS rows_without_id
    FROM (SELECT *, list_contains([latitude, longitude], 'NaN'::DOUBLE) AS dropped FROM raw_listings)
    GROUP BY list_time
)
SELECT read.*, rows_read - dropped_rows - coalesce(written, 0) AS repeated_rows, coalesce(written, 0) AS house_rows
FROM read LEFT JOIN (SELECT list_time, count(*) AS written FROM all_house_rows GROUP BY list_time) USING (list_time)
