-- with: holdout_start
-- The homes without a number of rooms, and the newest ones.
SELECT ad_id, max(rooms) FILTER (isfinite(rooms) AND rooms > 0) AS known_rooms
FROM raw_listings
WHERE ad_id IS NOT NULL AND category NOT IN (1030, 1040)
GROUP BY ad_id
HAVING known_rooms IS NULL OR min(list_time) >= (FROM holdout_start)
