WITH minutes AS (
  SELECT date_trunc('minute', event_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
         city,
         avg(price) AS average_price, sum(living_area)::BIGINT AS total_living_area,
         avg(zestimate) AS average_zestimate, sum(bedrooms)::BIGINT AS total_bedrooms
  FROM decoded_messages
  WHERE event_time IS NOT NULL
  GROUP BY window_start, city
)
SELECT 'console' AS sink, * FROM minutes
UNION ALL
SELECT 'index', * FROM minutes
WHERE window_end + INTERVAL 1 MINUTE <= (SELECT max(event_time) FROM decoded_messages)
