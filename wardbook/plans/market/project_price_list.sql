-- with: offer_rows
WITH ads AS (
    SELECT *, rooms IS NULL OR list_contains([rooms], 'NaN'::DOUBLE) AS lacks_rooms,
        CAST(if(lacks_rooms, 0, floor(greatest(0, least(4, rooms)))) AS INT) AS room_count
    FROM offer_rows
    WHERE projectid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY (list_time, price, size, projectid, room_count) DESC) = 1
)
SELECT projectid, room_count, count(*) AS ads, min(price / 1e9) AS min_price, median(price / 1e9) AS median_price,
    median(unit_price) AS median_unit_price, median(unit_price) / min(project_median) AS project_ratio
FROM (SELECT *, median(unit_price) OVER (PARTITION BY projectid) AS project_median FROM ads)
GROUP BY ALL
