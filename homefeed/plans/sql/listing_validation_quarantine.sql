WITH checked AS (
  SELECT event_id, concat_ws(',',
    if(event_time <= arrived_at + INTERVAL 1 MINUTE, NULL, 'time'),
    if(regexp_full_match(zpid, '[0-9]+') AND try_cast(zpid AS BIGINT) BETWEEN 19000000 AND 442999999,
       NULL, 'zpid'),
    if(city IN (SELECT city FROM cities), NULL, 'city'),
    if(home_type IN ('SINGLE_FAMILY', 'CONDO', 'MANUFACTURED', 'MULTI_FAMILY'), NULL, 'home_type'),
    if(price BETWEEN 400000 AND 100000000, NULL, 'price'),
    if(bedrooms BETWEEN 1 AND 12, NULL, 'bedrooms'),
    if(bathrooms BETWEEN 1 AND bedrooms::BIGINT + 2, NULL, 'bathrooms'),
    if(living_area BETWEEN 400 * bedrooms::BIGINT AND 800 * bedrooms::BIGINT, NULL, 'living_area')
  ) AS failed_rules
  FROM stored_events
)
SELECT event_id, failed_rules = '' AS is_valid, failed_rules FROM checked
