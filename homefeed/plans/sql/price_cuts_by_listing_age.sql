SELECT city,
       CASE WHEN days_on_site >= 180 THEN 180 WHEN days_on_site >= 90 THEN 90
            WHEN days_on_site >= 60 THEN 60 WHEN days_on_site >= 30 THEN 30 ELSE 0 END AS age_from,
       count(*) AS listings, count(*) FILTER (price_change < 0) AS cuts,
       count(*) FILTER (price_change > 0) AS raises,
       avg(abs(price_change::DOUBLE) / (price - price_change)) FILTER (price_change < 0) AS average_cut
FROM current_listings
WHERE is_priced AND days_on_site >= 0
GROUP BY city, age_from
