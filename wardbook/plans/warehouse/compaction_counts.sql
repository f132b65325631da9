-- Each day's rows before and after removing exact repeats.
SELECT list_time, CAST(sum(copies) AS BIGINT) AS rows_before, count(*) AS rows_after, count(DISTINCT ad_id) AS ads
FROM (SELECT *, count(*) AS copies FROM raw_listings GROUP BY ALL)
GROUP BY list_time
