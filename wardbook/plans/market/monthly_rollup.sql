-- with: offers
SELECT list_month, category,
    CASE grouping(region_v2, area_v2, ward) WHEN 0 THEN 'ward' WHEN 1 THEN 'district' WHEN 3 THEN 'region'
        ELSE 'all' END AS place_level,
    region_v2, area_v2, ward, count(*) AS offers, count(DISTINCT ad_id) AS ads,
    avg(price / 1e9) AS average_price, avg(unit_price) AS average_unit_price, avg(size) AS average_size
FROM offers
GROUP BY list_month, category, ROLLUP (region_v2, area_v2, ward)
