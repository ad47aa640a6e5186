SELECT city, (row_number() OVER (PARTITION BY city ORDER BY listings DESC, broker_name))::INT AS place,
       broker_name, listings, listings / sum(listings) OVER (PARTITION BY city) AS share, listed_value
FROM (SELECT city, broker_name, count(*) AS listings, sum(price) FILTER (is_priced) AS listed_value
      FROM current_listings WHERE broker_name IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5
