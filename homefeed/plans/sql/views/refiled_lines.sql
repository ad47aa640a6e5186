SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS doc
FROM (SELECT regexp_replace(line, '[\r\n]', ' ', 'g') AS line,
             try_strptime(regexp_extract(file_path, '^/raw/(\d{4}/[1-9]\d?/[1-9]\d?)/[^/]+$', 1),
                          '%Y/%-m/%-d')::DATE AS day
      FROM archive_lines)
