WITH used AS (
  SELECT *, min(event_time::DATE) OVER (PARTITION BY zpid) AS first_day
  FROM stored_events WHERE zpid IS NOT NULL AND event_time IS NOT NULL
), states AS (
  SELECT * FROM (SELECT *, event_time::DATE + unnest(range(7))::INT AS day FROM used)
  WHERE day <= (SELECT max(event_time)::DATE FROM used)
  QUALIFY row_number() OVER (PARTITION BY zpid, day ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT day, city, count(*) AS active_listings, count(*) FILTER (day = first_day) AS new_listings,
       avg(price) FILTER (is_priced) AS average_price
FROM states
GROUP BY day, city
