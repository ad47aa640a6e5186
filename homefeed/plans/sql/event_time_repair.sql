SELECT msg_partition, msg_offset, time_unit, coalesce(sent_at, arrived_at) AS event_time,
       epoch_ms(date_trunc('millisecond', coalesce(sent_at, arrived_at))) AS timestamp_ms, is_ahead
FROM guessed_times
