WITH times AS (
  SELECT DISTINCT city, event_time FROM stored_events
  WHERE event_time IS NOT NULL AND city IN (SELECT city FROM cities)
), gaps AS (
  SELECT city, event_time AS silent_from,
         lead(event_time) OVER (PARTITION BY city ORDER BY event_time) AS silent_until,
         epoch_us(coalesce(silent_until, max(event_time) OVER ())) - epoch_us(event_time) AS micros
  FROM times
)
SELECT city, silent_from, silent_until, micros // 1000 AS silent_ms FROM gaps WHERE micros > 7200000000
