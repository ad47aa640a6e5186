SELECT msg_partition, msg_offset, arrived_at, text AS message FROM message_texts
