SELECT date_trunc('minute', event_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       city,
       avg(price) AS average_price, sum(living_area)::BIGINT AS total_living_area,
       avg(zestimate) AS average_zestimate, sum(bedrooms)::BIGINT AS total_bedrooms
FROM stored_events
WHERE event_time IS NOT NULL
GROUP BY window_start, city
