WITH different AS (
  SELECT event_time, city, price, living_area, zestimate, bedrooms,
         coalesce(min(day) < DATE '2023-12-11', false) AS is_expired
  FROM decoded_refiled WHERE event_time IS NOT NULL
  GROUP BY line, event_time, city, price, living_area, zestimate, bedrooms
)
SELECT date_trunc('minute', event_time) AS window_start, city,
       count(*) FILTER (is_expired) AS expired_lines, count(*) FILTER (NOT is_expired) AS kept_lines,
       avg(price) AS average_price, sum(living_area)::BIGINT AS total_living_area,
       avg(zestimate) AS average_zestimate, sum(bedrooms)::BIGINT AS total_bedrooms
FROM different GROUP BY window_start, city
