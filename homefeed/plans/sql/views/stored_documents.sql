SELECT *, make_timestamp(epoch_us(time_window.start_at)) AS window_start,
       row_number() OVER (PARTITION BY time_window.start_at, city
                          ORDER BY indexed_at DESC, doc_id DESC) = 1 AS is_newest
FROM index_docs
WHERE time_window.start_at IS NOT NULL
