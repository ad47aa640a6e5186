SELECT city, home_type, count(*) AS listings, quantile_cont(price, 0.25) AS p25_price,
       median(price) AS median_price, quantile_cont(price, 0.75) AS p75_price,
       median(price / living_area) FILTER (living_area > 0) AS median_price_per_sqft
FROM current_listings
WHERE is_priced
GROUP BY city, home_type
