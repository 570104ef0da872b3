-- Percent rank of series growth within size band and within primary genre.
WITH panel AS (
  SELECT artist_id, snapshot_date, arg_min(listeners, id) AS listeners
  FROM artist_snapshots GROUP BY artist_id, snapshot_date),
base AS (
  SELECT e.artist_id,
    CASE WHEN s >= 1000000 THEN '1M+' WHEN s >= 500000 THEN '500k-1M' WHEN s >= 250000 THEN '250k-500k'
         WHEN s >= 100000 THEN '100k-250k' WHEN s >= 50000 THEN '50k-100k' WHEN s >= 10000 THEN '10k-50k'
         ELSE '<10k' END AS size_band
  FROM (SELECT artist_id, arg_min(listeners, snapshot_date) AS s FROM panel GROUP BY artist_id) e
  JOIN artists a ON a.id = e.artist_id),
ser AS (SELECT artist_id, arg_min(listeners, snapshot_date) AS s, arg_max(listeners, snapshot_date) AS l,
               count(*) AS w FROM panel WHERE snapshot_date >= DATE '2026-05-10' GROUP BY artist_id),
growth AS (SELECT artist_id, CASE WHEN w < 2 OR s = 0 THEN NULL
                                  ELSE sign(l - s) * ((2 * abs(l - s)::HUGEINT * 10000 + s) // (2 * s)) END AS g100
           FROM ser),
m AS (SELECT ga.artist_id, g.genre, min(ga.rank_in_genre) AS r
      FROM genre_artists ga JOIN genres g ON g.id = ga.genre_id GROUP BY ga.artist_id, g.genre),
pg AS (SELECT artist_id, first(genre ORDER BY r, genre) AS primary_genre FROM m GROUP BY artist_id),
prof AS (SELECT b.artist_id, b.size_band, pg.primary_genre, growth.g100
         FROM base b LEFT JOIN growth USING (artist_id) LEFT JOIN pg USING (artist_id)),
pop AS (SELECT * FROM prof WHERE g100 IS NOT NULL),
r1 AS (SELECT artist_id, round(percent_rank() OVER (PARTITION BY size_band ORDER BY g100), 4) AS pct_rank_in_size_band
       FROM pop),
r2 AS (SELECT artist_id, round(percent_rank() OVER (PARTITION BY primary_genre ORDER BY g100), 4) AS pct_rank_in_genre
       FROM pop WHERE primary_genre IS NOT NULL)
SELECT prof.artist_id, r1.pct_rank_in_size_band, r2.pct_rank_in_genre
FROM prof LEFT JOIN r1 USING (artist_id) LEFT JOIN r2 USING (artist_id)
