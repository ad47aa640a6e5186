WITH busiest AS (
  SELECT broker_name FROM decoded_refiled WHERE broker_name IS NOT NULL
  GROUP BY broker_name ORDER BY count(*) DESC, broker_name LIMIT 1
), retracted AS (
  SELECT day, line FROM decoded_refiled WHERE NOT coalesce(broker_name = (FROM busiest), false)
), stages AS (
  SELECT 'refused' AS stage, day, line FROM refiled_lines
  UNION ALL SELECT 'retracted', day, line FROM retracted
  UNION ALL SELECT 'compacted', min(day), line FROM retracted WHERE json_valid(line) GROUP BY line
  UNION ALL SELECT unnest(['retracted', 'compacted']), day, NULL FROM refiled_lines
)
SELECT stage, day, count(line) AS line_count, coalesce(sum(strlen(line)), 0)::BIGINT AS line_bytes
FROM stages GROUP BY stage, day
