-- with: offers
SELECT * EXCLUDE (unit_price, list_month) FROM offers
