WITH busiest AS (
  SELECT broker_name FROM decoded_lines WHERE broker_name IS NOT NULL
  GROUP BY broker_name ORDER BY count(*) DESC, broker_name LIMIT 1
), timed AS (
  SELECT *, coalesce(broker_name = (FROM busiest), false) AS is_removed
  FROM decoded_lines WHERE event_time IS NOT NULL
), marked AS (
  SELECT *, NOT is_removed AND row_number() OVER (PARTITION BY line) = 1 AS counts FROM timed
)
SELECT date_trunc('minute', event_time) AS window_start, city,
       CASE WHEN bool_or(counts) THEN 'updated' ELSE 'deleted' END AS action,
       count(*) FILTER (is_removed) AS removed_lines, count(*) FILTER (counts) AS listing_count,
       avg(price) FILTER (counts) AS average_price,
       (sum(living_area) FILTER (counts))::BIGINT AS total_living_area,
       avg(zestimate) FILTER (counts) AS average_zestimate,
       (sum(bedrooms) FILTER (counts))::BIGINT AS total_bedrooms
FROM marked GROUP BY window_start, city HAVING bool_or(is_removed)
