SELECT property_id, count(DISTINCT zpid) AS listings, min(arrived_at)::DATE AS first_seen,
       max(arrived_at)::DATE - first_seen AS days_on_market,
       max(listed_at)::DATE - first_seen AS days_hidden,
       first(price ORDER BY arrived_at, event_id) FILTER (is_priced) AS first_price,
       last(price ORDER BY arrived_at, event_id) FILTER (is_priced) AS last_price
FROM (SELECT *, min(arrived_at) OVER (PARTITION BY zpid) AS listed_at FROM stored_events)
JOIN property_groups USING (zpid)
WHERE property_size > 1
GROUP BY property_id
