SELECT year(arrived_at)::INT AS year, month(arrived_at)::INT AS month, day(arrived_at)::INT AS day,
       translate(text, chr(13) || chr(10), '  ') AS line
FROM message_texts
WHERE doc IS NOT NULL
