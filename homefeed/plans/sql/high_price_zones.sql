WITH RECURSIVE dear AS (
  SELECT floor(latitude * 100)::INT AS cell_row, floor(longitude * 100)::INT AS cell_col,
         count(*) AS listings
  FROM current_listings
  WHERE is_priced AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  GROUP BY ALL HAVING 2 * count(*) FILTER (price > 3000000) > count(*)
), reach AS (
  SELECT cell_row, cell_col, cell_row AS to_row, cell_col AS to_col, listings FROM dear
  UNION
  SELECT r.cell_row, r.cell_col, d.cell_row, d.cell_col, d.listings
  FROM reach r JOIN dear d ON d.cell_row BETWEEN to_row - 1 AND to_row + 1
                          AND d.cell_col BETWEEN to_col - 1 AND to_col + 1
)
SELECT cell_row, cell_col, min(to_row) AS zone_row, first(to_col ORDER BY to_row, to_col) AS zone_col,
       count(*) AS zone_cells, sum(listings)::BIGINT AS zone_listings
FROM reach
GROUP BY cell_row, cell_col
