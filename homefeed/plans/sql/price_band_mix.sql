WITH banded AS (
  SELECT city,
         CASE WHEN price IS NULL OR isnan(price) THEN 'unknown' WHEN price < 400000 THEN 'below'
              WHEN price <= 1000000 THEN 'entry' WHEN price <= 3000000 THEN 'middle'
              WHEN price <= 10000000 THEN 'high' WHEN price <= 100000000 THEN 'luxury'
              ELSE 'above' END AS own_band,
         unnest(['unknown', 'below', 'entry', 'middle', 'high', 'luxury', 'above']) AS band
  FROM current_listings
)
SELECT city, band, count(*) FILTER (band = own_band) AS listings, listings / count(*) AS share
FROM banded
GROUP BY city, band
