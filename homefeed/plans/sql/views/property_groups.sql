WITH RECURSIVE clues AS (
  SELECT zpid, 'address' AS kind, address AS clue FROM stored_events WHERE address <> ''
  UNION
  SELECT zpid, 'photo', img_src FROM stored_events WHERE img_src <> ''
), links AS (
  SELECT DISTINCT a.zpid, b.zpid AS other FROM clues a JOIN clues b USING (kind, clue)
  WHERE a.zpid <> b.zpid
), reach AS (
  SELECT DISTINCT zpid, zpid AS other FROM stored_events WHERE zpid IS NOT NULL
  UNION
  SELECT reach.zpid, links.other FROM reach JOIN links ON links.zpid = reach.other
)
SELECT zpid, min(other) AS property_id, count(*) AS property_size FROM reach GROUP BY zpid
