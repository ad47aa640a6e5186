SELECT created_at::DATE AS day, city, count(*) AS published, count(*) AS archived,
       count(DISTINCT minute) FILTER (is_closed) AS indexed_windows,
       sum(living_area) FILTER (is_closed)::BIGINT AS indexed_living_area,
       sum(bedrooms) FILTER (is_closed)::BIGINT AS indexed_bedrooms
FROM (SELECT *, date_trunc('minute', created_at) AS minute,
             minute + INTERVAL 2 MINUTE <= max(created_at) OVER () AS is_closed
      FROM completed_drafts)
GROUP BY day, city
