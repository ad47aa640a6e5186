SELECT grouping(city) = 0 AS by_city, grouping(home_type) = 0 AS by_home_type,
       grouping(bedrooms) = 0 AS by_bedrooms, city, home_type, bedrooms, count(*) AS listing_count,
       avg(price) AS average_price, sum(living_area)::BIGINT AS total_living_area,
       avg(zestimate) AS average_zestimate, sum(bedrooms)::BIGINT AS total_bedrooms
FROM (SELECT * REPLACE (if(isfinite(price), price, NULL) AS price) FROM current_listings)
GROUP BY CUBE (city, home_type, bedrooms)
HAVING count(*) > 0
