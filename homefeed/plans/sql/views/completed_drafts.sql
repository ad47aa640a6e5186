SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at),
       epoch_ms(date_trunc('millisecond', make_timestamp(epoch_us(created_at)))) AS timestamp_ms,
       street_address || ', ' || city || ', CA ' || zipcode AS address,
       'https://listings.example/homes/' || replace(street_address, ' ', '-')
         || '-' || city || '-CA-' || zipcode || '/' AS detail_url,
       try_cast(trunc(price::DOUBLE * estimate_factor) AS BIGINT) AS zestimate,
       try_cast(trunc(price::DOUBLE * 0.004::DOUBLE) AS BIGINT) AS rent_zestimate,
       try_cast(trunc(price::DOUBLE * 0.7::DOUBLE) AS BIGINT) AS tax_assessed_value,
       try_cast(trunc(price::DOUBLE * change_rate) AS BIGINT) AS price_change
FROM listing_drafts
