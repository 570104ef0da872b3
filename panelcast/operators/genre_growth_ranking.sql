-- Qualifying genres from slowest to fastest median growth.
WITH panel AS (
  SELECT artist_id, snapshot_date, arg_min(listeners, id) AS listeners
  FROM artist_snapshots GROUP BY artist_id, snapshot_date),
kept AS (SELECT * FROM panel WHERE snapshot_date > (SELECT min(snapshot_date) FROM panel)
         AND artist_id IN (SELECT id FROM artists)),
g AS (SELECT *, lag(listeners) OVER (PARTITION BY artist_id ORDER BY snapshot_date) AS prev FROM kept),
gp AS (SELECT *, CASE WHEN prev IS NULL OR prev = 0 THEN NULL
                 ELSE sign(listeners - prev) * ((2 * abs(listeners - prev)::HUGEINT * 10000 + prev) // (2 * prev)) / 100.0
                 END AS pct FROM g),
per AS (SELECT artist_id, arg_min(listeners, snapshot_date) AS s, arg_max(listeners, snapshot_date) AS e,
               avg(pct) AS w, count(*) AS weeks FROM gp GROUP BY artist_id),
summ AS (SELECT artist_id, e, w, weeks,
           CASE WHEN s = 0 THEN NULL
                ELSE (sign(e - s) * ((2 * abs(e - s)::HUGEINT * 10000 + s) // (2 * s)))::DECIMAL(38, 0) / 100 END AS growth
         FROM per WHERE weeks >= 6),
m AS (SELECT DISTINCT g.genre, ga.artist_id FROM genre_artists ga JOIN genres g ON g.id = ga.genre_id),
gg AS (SELECT genre, count(*) AS artist_count, round(avg(growth), 2)::DOUBLE AS avg_total_pct_growth,
       round(quantile_cont(growth::DOUBLE, 0.5), 2) AS median_total_pct_growth,
       round(avg(w), 2) AS avg_weekly_pct_change, round(avg(e), 2) AS avg_listeners
FROM m JOIN summ USING (artist_id) GROUP BY genre HAVING count(*) >= 50)
SELECT row_number() OVER (ORDER BY median_total_pct_growth, genre)::INTEGER AS position, genre, artist_count,
       avg_total_pct_growth, median_total_pct_growth, avg_weekly_pct_change, avg_listeners
FROM gg
