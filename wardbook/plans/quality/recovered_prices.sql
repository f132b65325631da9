-- with: stated_values
-- The rows without a price, with the price that their displayed text states.
SELECT ad_id, list_time, price_string, stated_price AS recovered_price FROM stated_values WHERE lacks_price
