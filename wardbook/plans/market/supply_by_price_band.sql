-- Ads per district, category and price band, each by its latest priced row.
WITH ads AS (
    SELECT area_v2, category, floor(if(isfinite(rooms), rooms, NULL)) AS whole_rooms,
        list_max([start FOR start IN [0, 1, 2, 3, 5, 10, 20] IF start <= price / 1e9]) AS band_from
    FROM raw_listings
    WHERE ad_id IS NOT NULL AND isfinite(price) AND price > 0
    QUALIFY row_number() OVER (
        PARTITION BY ad_id ORDER BY (list_time, price, area_v2, category) DESC, whole_rooms DESC NULLS LAST
    ) = 1
)
SELECT area_v2, category, band_from, count(*) AS ads,
    count(*) FILTER (whole_rooms IS NULL OR whole_rooms < 1) AS rooms_none,
    count(*) FILTER (whole_rooms = 1) AS rooms_1,
    count(*) FILTER (whole_rooms = 2) AS rooms_2,
    count(*) FILTER (whole_rooms = 3) AS rooms_3,
    count(*) FILTER (whole_rooms >= 4) AS rooms_4_plus,
    sum(count(*)) OVER (market ORDER BY band_from) / sum(count(*)) OVER market AS cumulative_share
FROM ads
GROUP BY area_v2, category, band_from
WINDOW market AS (PARTITION BY area_v2, category)
