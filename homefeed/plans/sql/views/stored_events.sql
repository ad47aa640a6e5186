SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at,
                  make_timestamp(epoch_us(event_time)) AS event_time),
       isfinite(price) AND price > 0 AS is_priced
FROM listing_events
