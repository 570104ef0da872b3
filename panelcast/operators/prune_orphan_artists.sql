-- Artists with no snapshot, chart, genre or country row, and how many edges touch each.
WITH o AS (SELECT id FROM artists
           WHERE id NOT IN (SELECT artist_id FROM artist_snapshots) AND id NOT IN (SELECT artist_id FROM weekly_charts)
             AND id NOT IN (SELECT artist_id FROM genre_artists) AND id NOT IN (SELECT artist_id FROM country_artists))
SELECT o.id, (SELECT count(*) FROM artist_similarities e
              WHERE e.artist_id = o.id OR e.similar_artist_id = o.id) AS edges_removed
FROM o
