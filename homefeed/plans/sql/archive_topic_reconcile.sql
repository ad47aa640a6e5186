SELECT event_time::DATE AS day,
       count(*) FILTER (lines IS NOT NULL AND messages IS NOT NULL) AS in_both,
       count(*) FILTER (lines IS NULL) AS topic_only,
       count(*) FILTER (messages IS NULL) AS archive_only,
       coalesce(sum(lines - messages) FILTER (lines > messages), 0)::BIGINT AS surplus_lines
FROM (SELECT zpid, event_time, count(*) AS lines FROM decoded_lines GROUP BY ALL)
FULL JOIN (SELECT zpid, event_time, count(*) AS messages FROM decoded_messages GROUP BY ALL)
  USING (zpid, event_time)
WHERE zpid IS NOT NULL AND event_time IS NOT NULL
GROUP BY day
