SELECT day, city,
       (row_number() OVER (PARTITION BY day, city ORDER BY top_price DESC, zpid))::INT AS place,
       zpid, top_price
FROM (SELECT event_time::DATE AS day, city, zpid, max(price) AS top_price
      FROM stored_events WHERE zpid IS NOT NULL AND event_time IS NOT NULL AND is_priced
      GROUP BY ALL)
QUALIFY place <= 3
