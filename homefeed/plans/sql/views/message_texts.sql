SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc
FROM (SELECT msg_partition, msg_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at, payload,
             try(decode(payload)) AS text
      FROM topic_messages)
