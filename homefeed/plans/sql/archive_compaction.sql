WITH dated AS (
  SELECT *, NOT json_valid(line) AS is_broken,
         try_strptime(regexp_extract(file_path, '^/raw/(\d{4}/[1-9]\d?/[1-9]\d?)/[^/]+$', 1),
                      '%Y/%-m/%-d')::DATE AS day
  FROM archive_lines
)
SELECT day, count(DISTINCT file_path) AS files_before, count(*) AS lines_before,
       count(*) FILTER (is_broken) AS broken_lines,
       count(*) FILTER (NOT is_broken AND copy > 1) AS repeated_lines,
       count(*) FILTER (NOT is_broken AND copy = 1) AS lines_after
FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY day NULLS LAST) AS copy FROM dated)
GROUP BY day
