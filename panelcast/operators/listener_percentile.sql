-- Global percent rank of latest listeners, 4 places.
WITH panel AS (
  SELECT artist_id, snapshot_date, arg_min(listeners, id) AS listeners
  FROM artist_snapshots GROUP BY artist_id, snapshot_date),
l AS (SELECT artist_id, arg_max(listeners, snapshot_date) AS latest_listeners FROM panel GROUP BY artist_id)
SELECT artist_id, latest_listeners, round(percent_rank() OVER (ORDER BY latest_listeners), 4) AS listener_percentile
FROM l
