WITH matches AS (
  SELECT DISTINCT event_id,
    (SELECT min(c.city) FROM cities c
     WHERE lower(nfc_normalize(trim(c.city, ' '))) = lower(nfc_normalize(trim(e.city, ' ')))) AS by_name,
    (SELECT min(c.city) FROM cities c WHERE c.zipcode = left(e.zipcode, 5)) AS by_zipcode,
    (SELECT c.city FROM cities c
     WHERE abs(e.latitude - c.latitude) <= 0.05 AND abs(e.longitude - c.longitude) <= 0.05
     ORDER BY pow(e.latitude - c.latitude, 2) + pow(e.longitude - c.longitude, 2), c.city
     LIMIT 1) AS by_position,
    CASE lot_area_unit WHEN 'acres' THEN lot_area_value
                       WHEN 'sqft' THEN lot_area_value / 43560 END AS lot_acres
  FROM stored_events e
)
SELECT event_id, coalesce(by_name, by_zipcode, by_position) AS std_city,
       CASE WHEN by_name IS NOT NULL THEN 'name' WHEN by_zipcode IS NOT NULL THEN 'zipcode'
            WHEN by_position IS NOT NULL THEN 'position' ELSE 'none' END AS matched_by,
       lot_acres
FROM matches
