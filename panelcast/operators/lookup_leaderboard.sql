-- Leaderboard requests: one slice in rank order, invalid slices and limits rejected.
WITH panel AS (
  SELECT artist_id, snapshot_date, arg_min(listeners, id) AS listeners
  FROM artist_snapshots GROUP BY artist_id, snapshot_date),
base AS (
  SELECT e.artist_id, a.name, NOT regexp_matches(a.name, '(?i)darn|crud') AS safe,
    CASE WHEN st >= 1000000 THEN '1M+' WHEN st >= 500000 THEN '500k-1M' WHEN st >= 250000 THEN '250k-500k'
         WHEN st >= 100000 THEN '100k-250k' WHEN st >= 50000 THEN '50k-100k' WHEN st >= 10000 THEN '10k-50k'
         ELSE '<10k' END AS size_band
  FROM (SELECT artist_id, arg_min(listeners, snapshot_date) AS st FROM panel GROUP BY artist_id) e
  JOIN artists a ON a.id = e.artist_id),
ser AS (SELECT artist_id, arg_min(listeners, snapshot_date) AS s, arg_max(listeners, snapshot_date) AS l,
               count(*) AS w FROM panel WHERE snapshot_date >= DATE '2026-05-10' GROUP BY artist_id),
prof AS (SELECT b.*, ser.s, ser.l, ser.w,
           CASE WHEN ser.w < 2 OR ser.s = 0 THEN NULL
                ELSE sign(ser.l - ser.s) * ((2 * abs(ser.l - ser.s)::HUGEINT * 10000 + ser.s) // (2 * ser.s)) / 100.0
           END AS growth
         FROM base b LEFT JOIN ser USING (artist_id)),
cand AS (SELECT * FROM prof WHERE safe AND growth IS NOT NULL AND s >= 1000 AND w = (SELECT max(w) FROM prof)),
m AS (SELECT 'fastest_growing_pct' AS slice_type, artist_id, name, size_band, growth::DOUBLE AS v FROM cand
      UNION ALL SELECT 'biggest_listener_gain', artist_id, name, size_band, (l - s)::DOUBLE FROM cand
      UNION ALL SELECT 'most_listeners', artist_id, name, size_band, l::DOUBLE FROM cand),
sc AS (SELECT slice_type, 'all' AS slice_key, artist_id, name, v FROM m
       UNION ALL SELECT slice_type, size_band, artist_id, name, v FROM m),
lb AS (SELECT *, row_number() OVER (PARTITION BY slice_type, slice_key ORDER BY v DESC, artist_id) AS rank FROM sc),
r AS (SELECT request_id, slice_type, coalesce(slice_key, 'all') AS slice_key,
        CASE WHEN result_limit IS NULL THEN 20
             WHEN regexp_matches(result_limit, '^[0-9]{1,9}$') THEN result_limit::INTEGER END AS lim
      FROM api_requests WHERE endpoint = 'leaderboard'),
v AS (SELECT *, coalesce(slice_type IN ('fastest_growing_pct', 'biggest_listener_gain', 'most_listeners'), false)
                AND slice_key IN ('all', '<10k', '10k-50k', '50k-100k', '100k-250k', '250k-500k', '500k-1M', '1M+')
                AND coalesce(lim BETWEEN 1 AND 50, false) AS ok FROM r)
SELECT v.request_id, 'ok' AS status, lb.rank::INTEGER AS rank, lb.artist_id, lb.v AS metric_value, lb.name AS display_name
FROM v JOIN lb ON lb.slice_type = v.slice_type AND lb.slice_key = v.slice_key AND lb.rank <= v.lim WHERE v.ok
UNION ALL
SELECT request_id, 'invalid', NULL, NULL, NULL, NULL FROM v WHERE NOT v.ok
