WITH parsed AS (
  SELECT city, left(open_house, 3) AS weekday,
         [hour(strptime(clock, '%-I%p')) FOR clock IN string_split(open_house[6:], '-')] AS hours
  FROM current_listings
  WHERE regexp_full_match(open_house,
          '(Mon|Tue|Wed|Thu|Fri|Sat|Sun)\. ([1-9]|1[0-2])[ap]m-([1-9]|1[0-2])[ap]m')
)
SELECT city, weekday, hour_of_day, count(*) AS open_homes
FROM (SELECT city, weekday, unnest(range(hours[1], hours[2]))::INT AS hour_of_day FROM parsed)
GROUP BY ALL
