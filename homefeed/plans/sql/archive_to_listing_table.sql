SELECT file_path, line_no, CASE WHEN starts_with(file_path, '/raw/2023/11/') THEN 1 ELSE 2 END AS load_no,
       event_time::DATE AS event_date, event_time, zpid, city, home_type, price, zestimate,
       living_area, bedrooms
FROM decoded_lines
WHERE event_time IS NOT NULL
