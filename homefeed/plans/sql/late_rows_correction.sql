WITH weeks AS (
  SELECT date_trunc('week', arrived_at) AS week, max(event_time) AS newest
  FROM stored_events GROUP BY week
), frontiers AS (
  SELECT week, (SELECT max(newest) FROM weeks e WHERE e.week < w.week) AS frontier FROM weeks w
), marked AS (
  SELECT *, coalesce(date_trunc('minute', event_time) + INTERVAL 2 MINUTE <= frontier, false) AS lost
  FROM stored_events JOIN frontiers ON week = date_trunc('week', arrived_at)
)
SELECT date_trunc('minute', event_time) AS window_start,
       city, count(*) FILTER (lost) AS lost_rows, count(*) FILTER (NOT lost) AS counted_rows,
       avg(price) AS average_price, sum(living_area)::BIGINT AS total_living_area,
       avg(zestimate) AS average_zestimate, sum(bedrooms)::BIGINT AS total_bedrooms
FROM marked
WHERE event_time IS NOT NULL
GROUP BY window_start, city
HAVING lost_rows > 0
