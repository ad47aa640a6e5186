SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_row,
       floor(longitude * cells_per_degree)::INT AS cell_col, count(*) AS listings,
       avg(price) FILTER (is_priced) AS average_price, max(price) FILTER (is_priced) AS max_price
FROM (SELECT *, unnest([10, 100, 1000]) AS cells_per_degree FROM current_listings
      WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
GROUP BY ALL
