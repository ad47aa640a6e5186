SELECT window_start, city, doc_id, average_price, total_living_area, average_zestimate,
       total_bedrooms, count(*) OVER same_key AS copies,
       count(DISTINCT (average_price, total_living_area, average_zestimate, total_bedrooms))
         OVER same_key AS versions
FROM stored_documents
WINDOW same_key AS (PARTITION BY window_start, city)
QUALIFY is_newest
