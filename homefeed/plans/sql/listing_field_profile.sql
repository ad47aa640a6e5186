WITH figures AS (
  SELECT {'total_rows': count(*),
          'null_rows': count(*) - count(COLUMNS(* EXCLUDE (event_id, arrived_at, is_priced))),
          'distinct_values': count(DISTINCT COLUMNS(* EXCLUDE (event_id, arrived_at, is_priced))),
          'type': any_value(typeof(COLUMNS(* EXCLUDE (event_id, arrived_at, is_priced)))),
          'shortest': min(length(COLUMNS(* EXCLUDE (event_id, arrived_at, is_priced))::VARCHAR)),
          'longest': max(length(COLUMNS(* EXCLUDE (event_id, arrived_at, is_priced))::VARCHAR))} AS '\0'
  FROM stored_events
)
SELECT field, f.total_rows, f.null_rows, f.distinct_values,
       if(f.type = 'VARCHAR', f.shortest, NULL)::INT AS min_length,
       if(f.type = 'VARCHAR', f.longest, NULL)::INT AS max_length
FROM (UNPIVOT figures ON COLUMNS(*) INTO NAME field VALUE f)
