-- Size band of every artist from its starting listeners over all dates.
WITH panel AS (
  SELECT artist_id, snapshot_date, arg_min(listeners, id) AS listeners
  FROM artist_snapshots GROUP BY artist_id, snapshot_date),
s AS (SELECT artist_id, arg_min(listeners, snapshot_date) AS starting_listeners FROM panel GROUP BY artist_id)
SELECT artist_id, starting_listeners,
  CASE WHEN starting_listeners >= 1000000 THEN '1M+' WHEN starting_listeners >= 500000 THEN '500k-1M'
       WHEN starting_listeners >= 250000 THEN '250k-500k' WHEN starting_listeners >= 100000 THEN '100k-250k'
       WHEN starting_listeners >= 50000 THEN '50k-100k' WHEN starting_listeners >= 10000 THEN '10k-50k'
       ELSE '<10k' END AS size_band,
  CASE WHEN starting_listeners >= 1000000 THEN 7 WHEN starting_listeners >= 500000 THEN 6
       WHEN starting_listeners >= 250000 THEN 5 WHEN starting_listeners >= 100000 THEN 4
       WHEN starting_listeners >= 50000 THEN 3 WHEN starting_listeners >= 10000 THEN 2 ELSE 1 END AS size_band_sort
FROM s
