-- Artists sharing lower(trim(name)) with a lower id, and their snapshot rows.
WITH k AS (SELECT id, lower(trim(name)) AS key FROM artists),
s AS (SELECT key, min(id) AS survivor FROM k GROUP BY key)
SELECT k.id AS loser_id, s.survivor AS survivor_id,
       (SELECT count(*) FROM artist_snapshots x WHERE x.artist_id = k.id) AS snapshots_removed
FROM k JOIN s USING (key) WHERE k.id <> s.survivor
