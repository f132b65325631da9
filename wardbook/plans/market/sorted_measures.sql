-- All usable values of each measure per district and category, in ascending order.
SELECT area_v2, category, measure_name, count(*) AS value_count, list(value ORDER BY value) AS ascending_values
FROM raw_listings UNPIVOT (value FOR measure_name IN (price, price_million_per_m2, size))
WHERE isfinite(value) AND value > 0
GROUP BY ALL
