WITH used AS (
  SELECT DISTINCT event_id, zpid, address, event_time, price FROM stored_events
  WHERE zpid IS NOT NULL AND event_time IS NOT NULL AND address <> ''
)
SELECT e.event_id, e.zpid, e.address, m.event_id AS earlier_event_id, m.zpid AS earlier_zpid,
       if(isfinite(e.price) AND isfinite(m.price), e.price - m.price, NULL) AS price_difference
FROM used e JOIN used m ON m.address = e.address AND m.zpid <> e.zpid
 AND m.event_time < e.event_time AND m.event_time >= e.event_time - INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY m.event_time DESC, m.event_id DESC) = 1
