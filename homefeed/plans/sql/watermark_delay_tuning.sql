WITH seen AS (
  SELECT date_trunc('minute', event_time) AS minute, city,
         max(event_time) OVER (ORDER BY arrived_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS frontier
  FROM stored_events WHERE event_time IS NOT NULL
)
SELECT delay_seconds, (SELECT count(*) FROM seen) AS total_rows, count(minute) AS lost_rows,
       count(DISTINCT (minute, city)) FILTER (minute IS NOT NULL) AS affected_groups
FROM (VALUES (60), (600), (3600), (21600), (86400)) delays(delay_seconds)
LEFT JOIN seen ON minute + INTERVAL 1 MINUTE <= frontier - to_seconds(delay_seconds)
GROUP BY delay_seconds
