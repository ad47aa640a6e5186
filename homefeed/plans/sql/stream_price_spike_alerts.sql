WITH used AS (
  SELECT city, event_time, price FROM stored_events WHERE event_time IS NOT NULL AND is_priced
), hours AS (
  SELECT city, date_trunc('hour', event_time) AS hour_start, count(*) AS events,
         avg(price) AS average_price
  FROM used GROUP BY ALL
), compared AS (
  SELECT h.*, count(*) AS baseline_events, avg(u.price) AS baseline_price
  FROM hours h JOIN used u ON u.city IS NOT DISTINCT FROM h.city
   AND u.event_time >= hour_start - INTERVAL 168 HOUR AND u.event_time < hour_start
  WHERE events >= 3 AND hour_start + INTERVAL 61 MINUTE <= (SELECT max(event_time) FROM used)
  GROUP BY ALL
)
SELECT city, hour_start, if(average_price > baseline_price, 'up', 'down') AS direction, events,
       average_price, baseline_events, baseline_price
FROM compared
WHERE baseline_events >= 3
  AND (average_price >= 2 * baseline_price OR average_price <= baseline_price / 2)
