-- Runbook findings after a load.
WITH d AS (SELECT lower(trim(name)) AS item, count(*) AS value FROM artists GROUP BY 1 HAVING count(*) > 1
           ORDER BY value DESC, item LIMIT 20)
SELECT 'duplicate_name' AS "check", item, value FROM d
UNION ALL SELECT 'uncharted_artists', NULL, count(*) FROM artists WHERE id NOT IN (SELECT artist_id FROM weekly_charts)
UNION ALL SELECT 'chart_rows', strftime(snapshot_date, '%Y-%m-%d'), count(*) FROM weekly_charts GROUP BY snapshot_date
UNION ALL SELECT 'duplicate_chart_row',
                 artist_id::VARCHAR || '|' || page::VARCHAR || '|' || rank::VARCHAR || '|' || strftime(snapshot_date, '%Y-%m-%d'),
                 count(*) FROM weekly_charts GROUP BY artist_id, page, rank, snapshot_date HAVING count(*) > 1
UNION ALL SELECT 'genre_case_variant', lower(genre), count(DISTINCT genre) FROM genres GROUP BY lower(genre)
          HAVING count(DISTINCT genre) > 1
