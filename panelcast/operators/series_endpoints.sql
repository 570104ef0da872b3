-- First and latest dates and values by date per artist.
WITH panel AS (
  SELECT artist_id, snapshot_date, arg_min(listeners, id) AS listeners, arg_min(playcount, id) AS playcount
  FROM artist_snapshots GROUP BY artist_id, snapshot_date)
SELECT artist_id, min(snapshot_date) AS first_snapshot_date, max(snapshot_date) AS latest_snapshot_date,
       count(*) AS weeks_tracked, arg_min(listeners, snapshot_date) AS starting_listeners,
       arg_max(listeners, snapshot_date) AS latest_listeners, arg_max(playcount, snapshot_date) AS latest_playcount
FROM panel GROUP BY artist_id
