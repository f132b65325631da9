-- with: offers, holdout_start
-- The newest cases, each valued by the median unit price of its category's earlier cases.
WITH cases AS (
    SELECT DISTINCT ad_id, list_time, category, size, price FROM offers
), medians AS (
    SELECT category, median(price / size) AS usual FROM cases WHERE list_time < (FROM holdout_start) GROUP BY category
)
SELECT cases.*, size * usual AS baseline_price
FROM cases LEFT JOIN medians USING (category)
WHERE list_time >= (FROM holdout_start)
