WITH delivered AS (
  SELECT date_trunc('week', arrived_at)::DATE AS delivery, msg_partition, msg_offset, is_readable,
         event_time
  FROM decoded_messages
), watermarks AS (
  SELECT delivery,
         (SELECT max(event_time) FROM delivered e WHERE e.delivery < d.delivery)
           - INTERVAL 1 MINUTE AS watermark
  FROM (SELECT DISTINCT delivery FROM delivered) d
), judged AS (
  SELECT *, CASE WHEN NOT is_readable THEN 'unreadable'
                 WHEN event_time IS NULL THEN 'untimed'
                 WHEN date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= watermark THEN 'late'
                 ELSE 'counted' END AS verdict
  FROM delivered JOIN watermarks USING (delivery)
), entries AS (
  SELECT delivery, msg_partition, watermark, count(*) AS messages,
         count(*) FILTER (verdict = 'unreadable') AS unreadable,
         count(*) FILTER (verdict = 'untimed') AS untimed,
         count(*) FILTER (verdict = 'late') AS late,
         count(*) FILTER (verdict = 'counted') AS counted
  FROM judged GROUP BY ALL
)
SELECT *, (SELECT max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) FROM delivered d
           WHERE d.msg_partition = e.msg_partition AND d.delivery <= e.delivery) AS missing_offsets
FROM entries e
