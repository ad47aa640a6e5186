SELECT date_trunc('minute', event_time) AS window_start,
       city, count(*) AS listing_count,
       avg(price) AS average_price, sum(living_area)::BIGINT AS total_living_area,
       avg(zestimate) AS average_zestimate, sum(bedrooms)::BIGINT AS total_bedrooms
FROM (SELECT DISTINCT ON (line) * FROM decoded_lines)
WHERE event_time IS NOT NULL
GROUP BY window_start, city
