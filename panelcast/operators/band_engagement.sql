-- Per size band: mean plays per listener and mean listeners at the latest snapshot.
WITH panel AS (
  SELECT artist_id, snapshot_date, arg_min(listeners, id) AS listeners, arg_min(playcount, id) AS playcount
  FROM artist_snapshots GROUP BY artist_id, snapshot_date),
ends AS (SELECT artist_id, arg_min(listeners, snapshot_date) AS s, arg_max(listeners, snapshot_date) AS l,
                arg_max(playcount, snapshot_date) AS p FROM panel GROUP BY artist_id),
base AS (SELECT e.*, CASE WHEN s >= 1000000 THEN '1M+' WHEN s >= 500000 THEN '500k-1M' WHEN s >= 250000 THEN '250k-500k'
                          WHEN s >= 100000 THEN '100k-250k' WHEN s >= 50000 THEN '50k-100k' WHEN s >= 10000 THEN '10k-50k'
                          ELSE '<10k' END AS size_band
         FROM ends e JOIN artists a ON a.id = e.artist_id)
SELECT size_band, round(avg(CASE WHEN l = 0 THEN NULL ELSE p::DOUBLE / l END), 2) AS avg_plays_per_listener,
       round(avg(l), 0) AS avg_listeners, count(*) AS artists
FROM base GROUP BY size_band
