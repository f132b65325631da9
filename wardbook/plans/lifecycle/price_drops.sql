-- with: price_steps
SELECT sighting_id, ad_id, fetched_at, previous_price, price, (previous_price - price) / previous_price AS drop_share
FROM price_steps
WHERE 20 * price <= 19 * previous_price
