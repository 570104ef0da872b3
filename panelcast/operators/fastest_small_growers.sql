-- The 25 fastest growers below 250k starting listeners with over 5000 at the start and six or more weeks.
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
band AS (SELECT artist_id, arg_min(listeners, snapshot_date) AS st FROM panel GROUP BY artist_id),
chart AS (SELECT artist_id, min(page) AS min_page FROM weekly_charts GROUP BY artist_id),
c AS (SELECT per.*, a.name, chart.min_page,
             CASE WHEN s = 0 THEN NULL
                  ELSE sign(e - s) * ((2 * abs(e - s)::HUGEINT * 10000 + s) // (2 * s)) / 100.0 END AS growth
      FROM per JOIN artists a ON a.id = per.artist_id JOIN band USING (artist_id) LEFT JOIN chart USING (artist_id)
      WHERE band.st < 250000 AND weeks >= 6 AND s > 5000)
SELECT row_number() OVER (ORDER BY growth DESC NULLS LAST, artist_id)::INTEGER AS position, artist_id,
       name AS artist_name, min_page::INTEGER AS min_page, s AS listeners_start, e AS listeners_latest,
       e - s AS total_listener_delta, growth AS total_pct_growth, w AS avg_weekly_pct_change, weeks AS weeks_tracked
FROM c ORDER BY position LIMIT 25
