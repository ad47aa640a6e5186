WITH arrivals AS (
  SELECT arrived_at::DATE AS day, count(*) AS published, count(doc) AS archived
  FROM message_texts GROUP BY day
), windows AS (
  SELECT minute::DATE AS day, count(*) AS indexed_windows
  FROM (SELECT DISTINCT date_trunc('minute', event_time) AS minute, city FROM decoded_messages)
  WHERE minute + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM decoded_messages)
  GROUP BY day
)
SELECT day, coalesce(published, 0) AS published, coalesce(archived, 0) AS archived,
       coalesce(published - archived, 0) AS rejected, coalesce(indexed_windows, 0) AS indexed_windows
FROM arrivals FULL JOIN windows USING (day)
