SELECT broker_name, count(*) AS events,
       count(*) FILTER (price_change IS NOT NULL AND date_price_changed IS NULL) AS change_without_date,
       count(*) FILTER (price_change IS NULL AND date_price_changed IS NOT NULL) AS date_without_change,
       count(*) FILTER (date_price_changed > floor(epoch_us(event_time) / 1000)) AS change_in_future,
       count(*) FILTER (opens <= 11 AND closes <= opens) AS open_house_backwards,
       count(*) FILTER (is_open_house AND open_house IS NULL) AS flag_without_open_house,
       count(*) FILTER (has_image AND img_src IS NULL) AS flag_without_image
FROM (SELECT DISTINCT ON (event_id) *,
             try_cast(regexp_extract(open_house, ' ([1-9]\d?)pm-([1-9]\d?)pm$', 1) AS INT) AS opens,
             try_cast(regexp_extract(open_house, ' ([1-9]\d?)pm-([1-9]\d?)pm$', 2) AS INT) AS closes
      FROM stored_events)
GROUP BY broker_name
