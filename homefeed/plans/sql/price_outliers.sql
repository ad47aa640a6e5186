SELECT zpid, city, home_type, price_per_sqft,
       quantile_cont(price_per_sqft, 0.25) OVER segment AS q1,
       quantile_cont(price_per_sqft, 0.75) OVER segment AS q3,
       CASE WHEN price_per_sqft < q1 - 3 * (q3 - q1) THEN 'low'
            WHEN price_per_sqft > q3 + 3 * (q3 - q1) THEN 'high' END AS side
FROM (SELECT *, price / living_area AS price_per_sqft
      FROM current_listings WHERE is_priced AND living_area > 0)
WINDOW segment AS (PARTITION BY city, home_type)
QUALIFY count(*) OVER segment >= 8 AND side IS NOT NULL
