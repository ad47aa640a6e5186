SELECT grain, date_trunc(grain, event_time) AS period_start, city, count(*) AS listing_count,
       avg(price) AS average_price, sum(living_area)::BIGINT AS total_living_area,
       avg(zestimate) AS average_zestimate, sum(bedrooms)::BIGINT AS total_bedrooms
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM stored_events)
WHERE event_time IS NOT NULL
GROUP BY grain, period_start, city
