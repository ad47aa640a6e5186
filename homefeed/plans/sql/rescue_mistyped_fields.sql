WITH inputs AS (
  SELECT msg_partition, msg_offset, doc,
         unnest(['price', 'zestimate', 'living_area', 'bedrooms']) AS field,
         unnest(['$.price', '$.zestimate', '$.livingArea', '$.bedrooms']) AS path,
         unnest([price, zestimate, living_area, bedrooms]) AS decoded
  FROM decoded_messages WHERE is_readable
), rescues AS (
  SELECT msg_partition, msg_offset, field,
         CASE WHEN json_type(doc, path) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN doc ->> path
              WHEN json_type(doc, path) = 'VARCHAR'
              THEN nullif(regexp_extract(translate(doc ->> path, '$,', ''), '^-?\d+(\.\d+)?$'), '')
         END::DOUBLE AS number_value,
         NULL::VARCHAR AS text_value
  FROM inputs WHERE decoded IS NULL
  UNION ALL
  SELECT msg_partition, msg_offset, 'city', NULL,
         CASE WHEN json_type(doc, '$.City') = 'VARCHAR' THEN doc ->> '$.City'
              WHEN json_type(doc, '$.CITY') = 'VARCHAR' THEN doc ->> '$.CITY' END
  FROM decoded_messages WHERE is_readable AND json_type(doc, '$.city') IS NULL
)
SELECT * FROM rescues WHERE number_value IS NOT NULL OR text_value IS NOT NULL
