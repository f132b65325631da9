-- The daily figures of `cleaned_rows`. Means are taken of whole thousandths, so they round exactly.
WITH measures AS (
    SELECT region_v2, area_v2, ward, list_time, category, measure, count(ad_id) AS number_list,
        count(value) AS n,
        sum(CAST(TRY_CAST(value::VARCHAR AS DECIMAL(30, 3)) * 1000 AS HUGEINT)) AS thousandths,
        CASE WHEN bool_and(abs(value) < 1e20) THEN sign(thousandths) * ((abs(thousandths) + 5 * n) // (10 * n)) / 100
            ELSE sum(value) / n END AS mean
    FROM cleaned_rows UNPIVOT INCLUDE NULLS (value FOR measure IN (price, price_million_per_m2, size))
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT region_v2, area_v2, ward, list_time, category,
    max(mean) FILTER (measure = 'price') AS average_price,
    max(mean) FILTER (measure = 'price_million_per_m2') AS average_price_per_m2,
    max(mean) FILTER (measure = 'size') AS average_size,
    max(number_list) AS number_list
FROM measures
GROUP BY ALL
