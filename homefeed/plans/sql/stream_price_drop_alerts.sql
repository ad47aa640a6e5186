WITH accepted AS (
  SELECT * FROM stored_events
  WHERE zpid IS NOT NULL AND event_time IS NOT NULL AND is_priced
  QUALIFY coalesce(event_time > max(event_time) OVER (
    PARTITION BY zpid ORDER BY arrived_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ), true)
)
SELECT event_id, zpid, event_time, city, price,
       lag(price) OVER (PARTITION BY zpid ORDER BY arrived_at, event_id) AS previous_price,
       (previous_price - price) / previous_price AS drop_share
FROM accepted
QUALIFY 100 * price <= 95 * previous_price
