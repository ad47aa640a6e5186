SELECT *
FROM stored_events
WHERE zpid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zpid ORDER BY event_time DESC NULLS LAST, event_id DESC) = 1
