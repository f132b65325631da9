-- with: offers
-- The median is spelled out as the mean of the middle values, since ties between wards depend on its last bit.
WITH wards AS (
    SELECT region_v2, category, list_month, area_v2, ward, count(*) AS n,
        list(unit_price ORDER BY unit_price) AS prices,
        (prices[(n + 1) // 2] + prices[n // 2 + 1]) / 2 AS median_unit_price
    FROM offers
    GROUP BY 1, 2, 3, 4, 5
    HAVING n >= 3
)
SELECT region_v2, category, list_month,
    CAST(row_number() OVER (
        PARTITION BY region_v2, category, list_month ORDER BY median_unit_price DESC, area_v2, ward
    ) AS INT) AS price_rank,
    area_v2, ward, ward_name, n AS offers, median_unit_price
FROM wards
LEFT JOIN (SELECT area_v2, ward, min(ward_name) AS ward_name FROM ward_info GROUP BY ALL) USING (area_v2, ward)
QUALIFY price_rank <= 10
