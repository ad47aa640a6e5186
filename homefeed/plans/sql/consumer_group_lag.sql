WITH positions AS (
  SELECT group_name, msg_partition,
         (SELECT next_offset FROM offset_commits c
          WHERE c.group_name = g.group_name AND c.msg_partition = p.msg_partition
          ORDER BY committed_at DESC, next_offset DESC LIMIT 1) AS next_offset
  FROM (SELECT DISTINCT group_name FROM offset_commits) g,
       (SELECT DISTINCT msg_partition FROM topic_messages) p
)
SELECT group_name, p.msg_partition, next_offset, count(msg_offset) AS unread_messages,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS unread_bytes,
       min(arrived_at) AS oldest_unread_at
FROM positions p
LEFT JOIN message_texts m
  ON m.msg_partition = p.msg_partition AND coalesce(msg_offset >= next_offset, true)
GROUP BY ALL
