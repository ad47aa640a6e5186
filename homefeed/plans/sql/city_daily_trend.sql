WITH used AS (
  SELECT city, event_time::DATE AS day, price FROM stored_events
  WHERE event_time IS NOT NULL AND is_priced
)
SELECT d.city, d.day, count(*) FILTER (u.day = d.day) AS events,
       avg(price) FILTER (u.day = d.day) AS average_price,
       avg(price) FILTER (u.day > d.day - 7) AS average_price_7d,
       average_price / avg(price) FILTER (u.day = d.day - 7) AS week_ratio
FROM (SELECT DISTINCT city, day FROM used) d
JOIN used u ON u.city IS NOT DISTINCT FROM d.city AND u.day BETWEEN d.day - 7 AND d.day
GROUP BY d.city, d.day
