SELECT date_trunc('minute', event_time) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end, event_id, event_time
FROM stored_events
WHERE event_time IS NOT NULL
