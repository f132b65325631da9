-- Each ad's latest raw row, replaced by its latest placed sighting where that is news.
WITH stored AS (
    SELECT ad_id, list_time, area_v2, ward, category,
        if(list_contains([price], 'NaN'::DOUBLE), NULL, price) AS known_price
    FROM raw_listings
    WHERE ad_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ad_id ORDER BY list_time DESC, known_price DESC NULLS LAST, (area_v2, ward, category) DESC
    ) = 1
), incoming AS (
    SELECT ad_id,
        CASE WHEN list_time BETWEEN -62135596800000 AND 253402300799999
            THEN DATE '1970-01-01' + CAST(floor(list_time / 86400000) AS INT) END AS list_time,
        area_v2, ward, category, if(list_contains([price], 'NaN'::DOUBLE), NULL, price) AS known_price
    FROM ad_sightings
    WHERE COLUMNS(['ad_id', 'area_v2', 'ward', 'category', 'list_time']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY fetched_at DESC, sighting_id DESC) = 1
), merged AS (
    SELECT CASE WHEN s.ad_id IS NULL THEN 'inserted'
            WHEN i.list_time >= s.list_time AND i IS DISTINCT FROM s THEN 'updated'
            ELSE 'kept' END AS merge_action,
        if(merge_action = 'kept', s, i) AS winner
    FROM stored s FULL JOIN incoming i ON s.ad_id = i.ad_id
)
SELECT winner.ad_id, winner.list_time, winner.area_v2, winner.ward, winner.category, winner.known_price AS price,
    merge_action
FROM merged
