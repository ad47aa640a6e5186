WITH filed AS (
  SELECT *, arrived_at::DATE AS day, doc IS NOT NULL AS is_line,
         row_number() OVER (PARTITION BY translate(text, chr(13) || chr(10), '  ')
                            ORDER BY arrived_at) = 1 AS is_first
  FROM decoded_messages
), by_arrival AS (
  SELECT day, count(*) AS messages, count(*) FILTER (NOT is_line) AS rejected,
         count(*) FILTER (is_line AND NOT is_first) AS repeated_lines,
         count(*) FILTER (is_line AND is_first) AS kept_lines
  FROM filed GROUP BY day
), by_event AS (
  SELECT event_time::DATE AS day, count(DISTINCT (date_trunc('minute', event_time), city)) AS windows,
         sum(bedrooms)::BIGINT AS total_bedrooms
  FROM filed WHERE is_first AND event_time IS NOT NULL GROUP BY 1
)
SELECT day, coalesce(messages, 0) AS messages, coalesce(rejected, 0) AS rejected,
       coalesce(repeated_lines, 0) AS repeated_lines, coalesce(kept_lines, 0) AS kept_lines,
       coalesce(windows, 0) AS windows, total_bedrooms, 0 AS missing_events
FROM by_arrival FULL JOIN by_event USING (day)
