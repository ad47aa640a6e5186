SELECT zpid, event_id, event_time, city, home_type, price, broker_name,
       (SELECT min(event_time) FROM stored_events e WHERE e.zpid = l.zpid) AS first_seen
FROM current_listings l
