-- with: holdout_start
-- The newest ads with the category in which they were first filed.
SELECT ad_id, first(category ORDER BY list_time, category) AS category
FROM raw_listings
WHERE ad_id IS NOT NULL
GROUP BY ad_id
HAVING min(list_time) >= (FROM holdout_start)
