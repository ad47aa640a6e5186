WITH days AS (
  SELECT arrived_at::DATE AS day, count(*) AS n, list_sort(list(delay)) AS delays,
         count(*) FILTER (delay < 0) AS early_events, count(*) FILTER (delay > 60000) AS late_events
  FROM (SELECT DISTINCT event_id, arrived_at,
               (floor(epoch_us(arrived_at) / 1000) - floor(epoch_us(event_time) / 1000))::BIGINT AS delay
        FROM stored_events WHERE event_time IS NOT NULL)
  GROUP BY day
)
SELECT day, n AS events, early_events, late_events, delays[(50 * n + 99) // 100] AS p50_ms,
       delays[(95 * n + 99) // 100] AS p95_ms, delays[(99 * n + 99) // 100] AS p99_ms,
       delays[n] AS max_ms
FROM days
