SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(15 * step) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, city, count(*) AS listing_count,
       avg(price) AS average_price, sum(living_area)::BIGINT AS total_living_area,
       avg(zestimate) AS average_zestimate, sum(bedrooms)::BIGINT AS total_bedrooms
FROM (SELECT *, unnest(range(4)) AS step FROM decoded_messages WHERE event_time IS NOT NULL)
GROUP BY window_start, city
HAVING window_start + INTERVAL 61 MINUTE <= (SELECT max(event_time) FROM decoded_messages)
