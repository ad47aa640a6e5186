WITH timed AS (
  SELECT *, arrived_at < TIMESTAMP '2024-01-01' AS is_early,
         max(event_time) OVER () AS newest,
         max(event_time) FILTER (arrived_at < TIMESTAMP '2024-01-01') OVER () AS newest_early
  FROM decoded_messages WHERE event_time IS NOT NULL
), minutes AS (
  SELECT *, date_trunc('minute', event_time) AS window_start,
         window_start + INTERVAL 1 MINUTE AS window_end,
         CASE WHEN window_end <= newest_early - INTERVAL 1 MINUTE THEN 1 ELSE 4 END AS run_no
  FROM timed
), rebuilt AS (
  SELECT *, epoch_ms(epoch_ms(event_time) // 300000 * 300000) AS window_start,
         window_start + INTERVAL 5 MINUTE AS window_end, 5 AS run_no
  FROM timed
), counted AS (
  FROM minutes WHERE (is_early OR run_no = 4) AND window_end <= newest - INTERVAL 1 MINUTE
  UNION ALL FROM rebuilt WHERE window_end <= newest - INTERVAL 10 MINUTE
)
SELECT run_no, 'written' AS status, window_start, window_end, city,
       avg(price) AS average_price, sum(living_area)::BIGINT AS total_living_area,
       avg(zestimate) AS average_zestimate, sum(bedrooms)::BIGINT AS total_bedrooms
FROM counted GROUP BY run_no, window_start, window_end, city
UNION ALL BY NAME SELECT unnest([2, 3]) AS run_no, 'refused' AS status
