SELECT msg_partition, msg_offset,
       CASE WHEN payload IS NULL THEN 'missing'
            WHEN octet_length(payload) = 0 THEN 'empty'
            WHEN text IS NULL THEN 'not_utf8'
            WHEN doc IS NULL THEN 'not_json'
            WHEN json_type(doc) = 'OBJECT' THEN 'object'
            WHEN json_type(doc) = 'ARRAY' THEN 'array'
            ELSE 'scalar' END AS verdict,
       doc IS NOT NULL AS is_well_formed, octet_length(payload) AS payload_bytes
FROM message_texts
