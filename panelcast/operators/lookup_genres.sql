-- Genre requests: the whole overview for a null q, else the genres equal to q ignoring case.
WITH panel AS (
  SELECT artist_id, snapshot_date, arg_min(listeners, id) AS listeners, arg_min(playcount, id) AS playcount
  FROM artist_snapshots GROUP BY artist_id, snapshot_date),
ends AS (SELECT artist_id, arg_min(listeners, snapshot_date) AS s, arg_max(listeners, snapshot_date) AS l,
                arg_max(playcount, snapshot_date) AS p FROM panel GROUP BY artist_id),
base AS (SELECT e.*, CASE WHEN s >= 1000000 THEN 7 WHEN s >= 500000 THEN 6 WHEN s >= 250000 THEN 5
                          WHEN s >= 100000 THEN 4 WHEN s >= 50000 THEN 3 WHEN s >= 10000 THEN 2 ELSE 1 END AS sort
         FROM ends e JOIN artists a ON a.id = e.artist_id),
m AS (SELECT DISTINCT g.id AS genre_id, g.genre, ga.artist_id FROM genre_artists ga JOIN genres g ON g.id = ga.genre_id),
gs AS (SELECT genre_id, genre, count(*) AS artist_count, round(avg(l), 0) AS avg_listeners,
  round(avg(CASE WHEN l = 0 THEN NULL ELSE p::DOUBLE / l END), 2) AS avg_plays_per_listener,
  count(*) FILTER (WHERE sort >= 5) AS large_count, count(*) FILTER (WHERE sort <= 4) AS small_count
FROM m JOIN base USING (artist_id) GROUP BY genre_id, genre),
gpanel AS (
  SELECT artist_id, snapshot_date, arg_min(listeners, id) AS listeners
  FROM artist_snapshots GROUP BY artist_id, snapshot_date),
kept AS (SELECT * FROM gpanel WHERE snapshot_date > (SELECT min(snapshot_date) FROM gpanel)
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
gm AS (SELECT DISTINCT g.genre, ga.artist_id FROM genre_artists ga JOIN genres g ON g.id = ga.genre_id),
gg AS (SELECT genre, count(*) AS artist_count, round(avg(growth), 2)::DOUBLE AS avg_total_pct_growth,
       round(quantile_cont(growth::DOUBLE, 0.5), 2) AS median_total_pct_growth,
       round(avg(w), 2) AS avg_weekly_pct_change, round(avg(e), 2) AS avg_listeners
FROM gm JOIN summ USING (artist_id) GROUP BY genre HAVING count(*) >= 50),
ov AS (SELECT gs.genre_id, gs.genre, gs.artist_count, gs.avg_listeners, gs.avg_plays_per_listener, gs.large_count,
       gs.small_count, gg.avg_total_pct_growth, gg.median_total_pct_growth,
       gg.avg_weekly_pct_change AS growth_avg_weekly_pct_change
FROM gs LEFT JOIN gg ON gg.genre = gs.genre),
r AS (SELECT request_id, q FROM api_requests WHERE endpoint = 'genres'),
j AS (SELECT r.request_id, ov.* FROM r LEFT JOIN ov ON r.q IS NULL OR lower(r.q) = lower(ov.genre))
SELECT request_id, CASE WHEN genre IS NULL THEN 'not_found' ELSE 'ok' END AS status,
  CASE WHEN genre IS NULL THEN NULL ELSE row_number() OVER (PARTITION BY request_id ORDER BY avg_listeners DESC NULLS LAST, genre) END::INTEGER AS position,
  genre, artist_count, avg_listeners, median_total_pct_growth
FROM j
