-- Per size band: interpolated quartiles and 90th percentile of latest listeners.
WITH panel AS (
  SELECT artist_id, snapshot_date, arg_min(listeners, id) AS listeners
  FROM artist_snapshots GROUP BY artist_id, snapshot_date),
ends AS (SELECT artist_id, arg_min(listeners, snapshot_date) AS s, arg_max(listeners, snapshot_date) AS l
         FROM panel GROUP BY artist_id),
base AS (SELECT e.*, CASE WHEN s >= 1000000 THEN '1M+' WHEN s >= 500000 THEN '500k-1M' WHEN s >= 250000 THEN '250k-500k'
                          WHEN s >= 100000 THEN '100k-250k' WHEN s >= 50000 THEN '50k-100k' WHEN s >= 10000 THEN '10k-50k'
                          ELSE '<10k' END AS size_band
         FROM ends e JOIN artists a ON a.id = e.artist_id)
SELECT size_band, quantile_cont(l, 0.25)::DOUBLE AS p25, quantile_cont(l, 0.5)::DOUBLE AS median,
       quantile_cont(l, 0.75)::DOUBLE AS p75, quantile_cont(l, 0.9)::DOUBLE AS p90
FROM base GROUP BY size_band
