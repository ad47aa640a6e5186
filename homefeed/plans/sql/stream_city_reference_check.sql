WITH checked AS (
  SELECT msg_partition, msg_offset,
         unnest(if(c.city IS NULL, ['unknown_city'], [
           if(m.zipcode = c.zipcode, NULL, 'wrong_zipcode'),
           if(abs(m.latitude - c.latitude) <= 0.05 AND abs(m.longitude - c.longitude) <= 0.05,
              NULL, 'stray_position')])) AS problem,
         m.city
  FROM decoded_messages m LEFT JOIN cities c ON c.city = m.city
  WHERE is_readable
)
SELECT * FROM checked WHERE problem IS NOT NULL
