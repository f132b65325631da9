-- with: same_properties
-- The homes with priced ads from several sellers, each ad by its latest price, with typing errors set aside.
WITH latest AS (
    SELECT ad_id, account_id, category, price FROM raw_listings
    WHERE ad_id IS NOT NULL AND account_id IS NOT NULL AND isfinite(price) AND price > 0
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY (list_time, price, account_id, category) DESC) = 1
), judged AS (
    SELECT *, first(price) OVER (PARTITION BY property_id ORDER BY greatest(price / usual, usual / price), price)
            AS credible,
        greatest(price / credible, credible / price) > 20 AS is_mistyped
    FROM same_properties JOIN (SELECT *, median(price) OVER (PARTITION BY category) AS usual FROM latest) USING (ad_id)
)
SELECT property_id, count(*) AS ads, count(DISTINCT account_id) AS sellers,
    first(ad_id ORDER BY is_mistyped, price, ad_id) AS cheapest_ad_id,
    min(price) FILTER (NOT is_mistyped) AS lowest_price, max(price) FILTER (NOT is_mistyped) AS highest_price,
    highest_price / lowest_price - 1 AS markup,
    count(*) FILTER (is_mistyped) AS mistyped_ads, min(price) AS lowest_listed, max(price) AS highest_listed
FROM judged
GROUP BY property_id
HAVING sellers > 1
