-- The figures of `daily_averages` with null for NaN and the infinities.
SELECT * REPLACE (
    if(isfinite(average_price), average_price, NULL) AS average_price,
    if(isfinite(average_price_per_m2), average_price_per_m2, NULL) AS average_price_per_m2,
    if(isfinite(average_size), average_size, NULL) AS average_size)
FROM daily_averages
