WITH commits AS (
  SELECT *, date_trunc('hour', make_timestamp(epoch_us(committed_at))) AS hour_start
  FROM offset_commits
), arrivals AS (
  SELECT msg_partition, msg_offset, date_trunc('hour', arrived_at) AS hour_start FROM message_texts
), hours AS (
  SELECT group_name, msg_partition, hour_start FROM commits
  UNION
  SELECT group_name, msg_partition, arrivals.hour_start FROM commits JOIN arrivals USING (msg_partition)
), positions AS (
  SELECT *, (SELECT next_offset FROM commits c
             WHERE c.group_name = h.group_name AND c.msg_partition = h.msg_partition
               AND c.hour_start <= h.hour_start
             ORDER BY committed_at DESC, next_offset DESC LIMIT 1) AS next_offset
  FROM hours h
)
SELECT group_name, p.msg_partition, p.hour_start, max(msg_offset) + 1 AS end_offset, next_offset,
       greatest(0, end_offset - greatest(next_offset, min(msg_offset))) AS offsets_behind
FROM positions p JOIN arrivals a ON a.msg_partition = p.msg_partition AND a.hour_start <= p.hour_start
GROUP BY group_name, p.msg_partition, p.hour_start, next_offset
