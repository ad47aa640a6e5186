SELECT date_trunc('week', window_start)::DATE AS week_start, city, count(*) AS windows,
       sum(total_living_area)::BIGINT AS total_living_area,
       sum(total_bedrooms)::BIGINT AS total_bedrooms,
       avg(average_price) FILTER (isfinite(average_price)) AS mean_window_price,
       max(average_price) FILTER (isfinite(average_price)) AS peak_window_price,
       first(window_start ORDER BY average_price DESC, window_start)
         FILTER (isfinite(average_price)) AS peak_window_start
FROM stored_documents
WHERE is_newest
GROUP BY week_start, city
