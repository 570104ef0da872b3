-- The quintile table over artists with six or more series weeks.
WITH panel AS (
  SELECT artist_id, snapshot_date, arg_min(listeners, id) AS listeners
  FROM artist_snapshots GROUP BY artist_id, snapshot_date),
per AS (
  SELECT artist_id, arg_min(listeners, snapshot_date) AS s, arg_max(listeners, snapshot_date) AS e, count(*) AS weeks
  FROM panel WHERE snapshot_date >= DATE '2026-05-10' GROUP BY artist_id),
kept AS (
  SELECT *, 100.0 * (e - s) / s AS growth, ntile(5) OVER (ORDER BY s, artist_id) AS q
  FROM per WHERE s > 0 AND weeks >= 6)
SELECT q::INTEGER AS quintile, count(*) AS artist_count, min(s) AS band_min, max(s) AS band_max,
       round(avg(growth), 2) AS avg_pct_growth, round(quantile_cont(growth, 0.5), 2) AS median_pct_growth,
       round(quantile_cont(growth, 0.9), 2) AS p90_pct_growth
FROM kept GROUP BY q
