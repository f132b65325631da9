-- Each district's ads on the 14 test days, and on the same weekday of the week before them.
WITH days AS (SELECT max(list_time) - 14 AS start, unnest(range(14))::INT AS ahead FROM raw_listings)
SELECT area_v2, start + ahead AS forecast_day,
    count(DISTINCT ad_id) FILTER (list_time = start + ahead) AS actual_ads,
    count(DISTINCT ad_id) FILTER (list_time = start + ahead % 7 - 7) AS baseline_ads
FROM raw_listings JOIN days ON list_time <= start + ahead
GROUP BY area_v2, start, ahead
HAVING min(list_time) < start
