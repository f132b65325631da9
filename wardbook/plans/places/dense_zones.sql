-- Dense map cells, each with the smallest cell that a chain of touching ones leads to.
WITH RECURSIVE cells AS (
    SELECT CAST(floor(latitude * 512) AS BIGINT) AS cell_y, CAST(floor(longitude * 512) AS BIGINT) AS cell_x,
        count(DISTINCT ad_id) AS ads
    FROM raw_listings
    WHERE ad_id IS NOT NULL AND isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
        AND (latitude <> 0 OR longitude <> 0)
    GROUP BY ALL
), dense AS (
    SELECT * FROM cells QUALIFY 2 * ads * count(*) OVER () >= 3 * sum(ads) OVER ()
), reached AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] AS origin FROM dense
    UNION
    SELECT d.cell_y, d.cell_x, origin
    FROM reached r JOIN dense d
        ON d.cell_y BETWEEN r.cell_y - 1 AND r.cell_y + 1 AND d.cell_x BETWEEN r.cell_x - 1 AND r.cell_x + 1
    WHERE origin < [d.cell_y, d.cell_x]
)
SELECT cell_y, cell_x, ads, origin[1] AS zone_y, origin[2] AS zone_x,
    count(*) OVER (PARTITION BY origin) AS zone_cells, CAST(sum(ads) OVER (PARTITION BY origin) AS BIGINT) AS zone_ads
FROM dense JOIN (SELECT cell_y, cell_x, min(origin) AS origin FROM reached GROUP BY ALL) USING (cell_y, cell_x)
