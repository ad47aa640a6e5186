SELECT draft_id, timestamp_ms,
       CASE WHEN timestamp_ms BETWEEN 0 AND 253402300799999 THEN epoch_ms(timestamp_ms) END AS event_time
FROM completed_drafts
