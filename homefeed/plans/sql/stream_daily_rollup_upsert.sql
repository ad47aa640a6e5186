SELECT event_time::DATE AS day, city, count(*) AS listing_count,
       max(date_trunc('week', arrived_at))::DATE AS last_delivery,
       avg(price) AS average_price, sum(living_area)::BIGINT AS total_living_area,
       avg(zestimate) AS average_zestimate, sum(bedrooms)::BIGINT AS total_bedrooms
FROM stored_events
WHERE event_time IS NOT NULL
GROUP BY day, city
