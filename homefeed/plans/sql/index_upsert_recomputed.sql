WITH recomputed AS (
  SELECT date_trunc('minute', event_time) AS window_start,
         city,
         avg(price) AS average_price, sum(living_area)::BIGINT AS total_living_area,
         avg(zestimate) AS average_zestimate, sum(bedrooms)::BIGINT AS total_bedrooms
  FROM decoded_messages
  WHERE event_time IS NOT NULL
  GROUP BY window_start, city
)
SELECT window_start, city,
       CASE WHEN EXISTS (SELECT 1 FROM stored_documents d WHERE d.window_start = r.window_start
                                                           AND d.city IS NOT DISTINCT FROM r.city)
            THEN 'updated' ELSE 'inserted' END AS action,
       average_price, total_living_area, average_zestimate, total_bedrooms
FROM recomputed r
UNION ALL
SELECT window_start, city, 'kept', average_price, total_living_area, average_zestimate, total_bedrooms
FROM stored_documents d
WHERE is_newest AND NOT EXISTS (SELECT 1 FROM recomputed r WHERE d.window_start = r.window_start
                                                            AND d.city IS NOT DISTINCT FROM r.city)
