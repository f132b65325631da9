-- Postings per region by the weekday and hour at UTC+7.
WITH postings AS (
    SELECT DISTINCT ad_id, region_v2, epoch_ms(list_time) AS utc_time, utc_time + INTERVAL 7 HOURS AS local_time
    FROM ad_sightings
    WHERE ad_id IS NOT NULL AND list_time IS NOT NULL AND region_v2 IS NOT NULL
)
SELECT region_v2, CAST(isodow(local_time) AS INT) AS local_weekday, CAST(hour(local_time) AS INT) AS local_hour,
    count(*) AS postings,
    count(*) / sum(count(*)) OVER (PARTITION BY region_v2) AS region_share,
    count(*) FILTER (CAST(local_time AS DATE) <> CAST(utc_time AS DATE)) AS other_day_postings
FROM postings
GROUP BY 1, 2, 3
