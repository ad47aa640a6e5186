WITH trusted AS (
  SELECT *, CASE WHEN is_ahead THEN arrived_at ELSE sent_at END AS counted_at
  FROM guessed_times
  WHERE sent_at IS NOT NULL
)
SELECT date_trunc('minute', counted_at) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       city,
       avg(price) AS average_price, sum(living_area)::BIGINT AS total_living_area,
       avg(zestimate) AS average_zestimate, sum(bedrooms)::BIGINT AS total_bedrooms
FROM trusted
GROUP BY window_start, city
HAVING window_start + INTERVAL 2 MINUTE <= (SELECT max(counted_at) FROM trusted)
