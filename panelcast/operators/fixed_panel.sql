-- Artists whose series starts on the earliest series date.
WITH panel AS (SELECT DISTINCT artist_id, snapshot_date FROM artist_snapshots WHERE snapshot_date >= DATE '2026-05-10'),
s AS (SELECT artist_id, min(snapshot_date) AS d FROM panel GROUP BY artist_id)
SELECT artist_id FROM s WHERE d = (SELECT min(snapshot_date) FROM panel)
