WITH positions AS (
  SELECT msg_partition, next_offset AS resumed_from
  FROM offset_commits WHERE group_name = 'archiver'
  QUALIFY row_number() OVER (PARTITION BY msg_partition
                             ORDER BY committed_at DESC, next_offset DESC) = 1
)
SELECT msg_partition, resumed_from, count(*) FILTER (is_due AND doc IS NOT NULL) AS archived,
       count(*) FILTER (is_due AND doc IS NULL) AS rejected,
       coalesce(max(msg_offset) FILTER (is_due) + 1, resumed_from) AS new_next_offset
FROM (SELECT *, coalesce(msg_offset >= resumed_from, true) AS is_due
      FROM message_texts LEFT JOIN positions USING (msg_partition))
GROUP BY msg_partition, resumed_from
