-- with: located_ads
SELECT cells_per_degree, CAST(floor(latitude * cells_per_degree) AS BIGINT) AS cell_y,
    CAST(floor(longitude * cells_per_degree) AS BIGINT) AS cell_x,
    category, count(*) AS ads, median(unit_price) AS median_unit_price
FROM (SELECT *, unnest([8, 64, 512]) AS cells_per_degree FROM located_ads)
GROUP BY ALL
