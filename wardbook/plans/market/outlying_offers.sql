-- with: offers
WITH centred AS (
    SELECT *, ln(unit_price) - median(ln(unit_price)) OVER (PARTITION BY area_v2, category) AS deviation FROM offers
), spreads AS (
    SELECT area_v2, category, median(abs(deviation)) AS spread
    FROM centred
    GROUP BY ALL
    HAVING count(*) >= 10 AND spread >= 1e-9
)
SELECT centred.* EXCLUDE (list_month, deviation), deviation / spread AS score
FROM centred JOIN spreads USING (area_v2, category)
WHERE abs(score) > 5
