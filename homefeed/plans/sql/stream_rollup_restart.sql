SELECT date_trunc('minute', event_time) AS window_start,
       city,
       CASE WHEN window_start + INTERVAL 2 MINUTE <= (
              SELECT max(event_time) FROM decoded_messages
              WHERE event_time < TIMESTAMP '2023-12-31 23:59:30') THEN 1 ELSE 2 END AS run_no,
       avg(price) AS average_price, sum(living_area)::BIGINT AS total_living_area,
       avg(zestimate) AS average_zestimate, sum(bedrooms)::BIGINT AS total_bedrooms
FROM decoded_messages
WHERE event_time IS NOT NULL
GROUP BY window_start, city
HAVING window_start + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM decoded_messages)
