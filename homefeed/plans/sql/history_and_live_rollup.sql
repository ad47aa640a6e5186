WITH sent AS (
  SELECT * FROM decoded_messages
  QUALIFY row_number() OVER (PARTITION BY zpid, event_time
                             ORDER BY arrived_at DESC, msg_partition DESC, msg_offset DESC) = 1
), archived AS (
  SELECT * FROM decoded_lines ANTI JOIN sent USING (zpid, event_time)
  QUALIFY row_number() OVER (PARTITION BY zpid, event_time ORDER BY file_path DESC, line_no DESC) = 1
)
SELECT event_time::DATE AS day, city, count(*) AS listing_count, count(file_path) AS from_archive,
       avg(price) AS average_price, sum(living_area)::BIGINT AS total_living_area,
       avg(zestimate) AS average_zestimate, sum(bedrooms)::BIGINT AS total_bedrooms
FROM (SELECT * FROM sent UNION ALL BY NAME SELECT * FROM archived)
WHERE zpid IS NOT NULL AND event_time IS NOT NULL
GROUP BY day, city
