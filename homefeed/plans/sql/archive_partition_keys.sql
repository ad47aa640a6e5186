SELECT msg_partition, msg_offset,
       year(arrived_at)::INT AS year, month(arrived_at)::INT AS month, day(arrived_at)::INT AS day
FROM message_texts
