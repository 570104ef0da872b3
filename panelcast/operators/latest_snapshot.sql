-- Each artist's newest listener and play counts.
WITH panel AS (
  SELECT artist_id, snapshot_date, arg_min(listeners, id) AS listeners, arg_min(playcount, id) AS playcount
  FROM artist_snapshots GROUP BY artist_id, snapshot_date)
SELECT artist_id, max(snapshot_date) AS snapshot_date, arg_max(listeners, snapshot_date) AS listeners,
       arg_max(playcount, snapshot_date) AS playcount
FROM panel GROUP BY artist_id
