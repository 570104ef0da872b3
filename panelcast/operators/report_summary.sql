-- Artists with growth rows, their longest tracking, and the latest raw snapshot date.
WITH panel AS (
  SELECT artist_id, snapshot_date FROM artist_snapshots GROUP BY artist_id, snapshot_date),
kept AS (SELECT * FROM panel WHERE snapshot_date > (SELECT min(snapshot_date) FROM panel)
         AND artist_id IN (SELECT id FROM artists)),
per AS (SELECT artist_id, count(*) AS weeks FROM kept GROUP BY artist_id)
SELECT (SELECT count(*) FROM per) AS artist_count, (SELECT max(weeks) FROM per) AS weeks_tracked,
       (SELECT max(snapshot_date) FROM artist_snapshots) AS latest_snapshot
