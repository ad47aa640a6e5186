WITH used AS (
  SELECT broker_name, event_time, living_area,
         event_time > lag(event_time) OVER (PARTITION BY broker_name ORDER BY event_time)
           + INTERVAL 10 MINUTE AS is_start
  FROM stored_events WHERE event_time IS NOT NULL AND broker_name IS NOT NULL
)
SELECT broker_name, min(event_time) AS session_start,
       max(event_time) + INTERVAL 10 MINUTE AS session_end, count(*) AS events,
       sum(living_area)::BIGINT AS total_living_area
FROM (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY broker_name ORDER BY event_time) AS session
      FROM used)
GROUP BY broker_name, session
HAVING session_end < (SELECT max(event_time) FROM used) - INTERVAL 1 MINUTE
