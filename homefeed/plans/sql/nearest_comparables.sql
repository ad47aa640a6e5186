WITH homes AS (
  SELECT zpid, home_type, bedrooms, price, latitude AS lat, longitude AS lon FROM current_listings
  WHERE is_priced AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
  SELECT a.zpid, b.zpid AS comparable_zpid, b.price AS comparable_price,
         2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
           AS distance_m
  FROM homes a JOIN homes b USING (home_type, bedrooms)
  WHERE a.zpid <> b.zpid AND abs(a.lat - b.lat) < 0.02
)
SELECT zpid, (row_number() OVER (PARTITION BY zpid ORDER BY distance_m, comparable_zpid))::INT AS place,
       comparable_zpid, distance_m, comparable_price
FROM pairs
WHERE distance_m <= 2000
QUALIFY place <= 5
