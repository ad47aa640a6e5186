SELECT DISTINCT *
FROM (
  SELECT event_id, unnest(['address', 'detail_url', 'rent_zestimate', 'tax_assessed_value']) AS field,
         unnest([address, detail_url, rent_zestimate::VARCHAR, tax_assessed_value::VARCHAR])
           AS stored_value,
         unnest([street_address || ', ' || city || ', CA ' || zipcode,
                 'https://listings.example/homes/' || replace(street_address, ' ', '-')
                   || '-' || city || '-CA-' || zipcode || '/',
                 try_cast(trunc(price * 0.004::DOUBLE) AS BIGINT)::VARCHAR,
                 try_cast(trunc(price * 0.7::DOUBLE) AS BIGINT)::VARCHAR]) AS expected_value
  FROM stored_events
)
WHERE expected_value IS NOT NULL AND stored_value IS DISTINCT FROM expected_value
