-- Child rows whose non-null key has no parent row.
SELECT 'artist_snapshots.artist_id' AS relation, artist_id AS key_value, count(*) AS row_count FROM artist_snapshots
  WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT id FROM artists) GROUP BY artist_id
UNION ALL SELECT 'weekly_charts.artist_id', artist_id, count(*) FROM weekly_charts
  WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT id FROM artists) GROUP BY artist_id
UNION ALL SELECT 'artist_similarities.artist_id', artist_id, count(*) FROM artist_similarities
  WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT id FROM artists) GROUP BY artist_id
UNION ALL SELECT 'artist_similarities.similar_artist_id', similar_artist_id, count(*) FROM artist_similarities
  WHERE similar_artist_id IS NOT NULL AND similar_artist_id NOT IN (SELECT id FROM artists) GROUP BY similar_artist_id
UNION ALL SELECT 'genre_artists.artist_id', artist_id, count(*) FROM genre_artists
  WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT id FROM artists) GROUP BY artist_id
UNION ALL SELECT 'country_artists.artist_id', artist_id, count(*) FROM country_artists
  WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT id FROM artists) GROUP BY artist_id
UNION ALL SELECT 'genre_artists.genre_id', genre_id, count(*) FROM genre_artists
  WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT id FROM genres) GROUP BY genre_id
UNION ALL SELECT 'country_artists.country_id', country_id, count(*) FROM country_artists
  WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT id FROM countries) GROUP BY country_id
