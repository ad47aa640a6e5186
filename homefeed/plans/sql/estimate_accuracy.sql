SELECT city, count(*) AS listings, median((zestimate - price) / price) AS median_error,
       median(abs(zestimate - price) / price) AS median_abs_error,
       avg((20 * abs(zestimate - price) <= price)::INT) AS share_within_5pct,
       avg((zestimate > price)::INT) AS share_above_price
FROM current_listings
WHERE is_priced AND zestimate > 0
GROUP BY city
