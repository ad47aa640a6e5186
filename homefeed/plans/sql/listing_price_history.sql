WITH prices AS (
  SELECT zpid, event_time, arg_max(price, event_id) AS price
  FROM stored_events WHERE zpid IS NOT NULL AND event_time IS NOT NULL AND is_priced
  GROUP BY ALL
), runs AS (
  SELECT *, lag(price) OVER (PARTITION BY zpid ORDER BY event_time) AS previous_price
  FROM prices QUALIFY price IS DISTINCT FROM previous_price
)
SELECT zpid, (row_number() OVER by_time)::INT AS version, price, previous_price,
       event_time AS valid_from, lead(event_time) OVER by_time AS valid_to
FROM runs
WINDOW by_time AS (PARTITION BY zpid ORDER BY event_time)
