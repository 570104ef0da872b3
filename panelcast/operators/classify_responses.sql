-- Every distinct response labelled ok, retryable, not_found or fatal; the HTTP status is tested first.
WITH r AS (SELECT DISTINCT ON (seq) * FROM api_responses ORDER BY seq),
e AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body)
                     AND regexp_matches(coalesce(json_extract_string(body, '$.error'), ''), '^-?[0-9]+(\.0+)?$')
                     THEN regexp_extract(json_extract_string(body, '$.error'), '^(-?[0-9]+)', 1)::INTEGER END AS error_code
      FROM r)
SELECT seq, method, artist_id, attempt, http_status, error_code,
  CASE WHEN http_status IS NULL OR http_status IN (429, 500, 502, 503, 504) THEN 'retryable'
       WHEN http_status >= 400 THEN 'fatal'
       WHEN error_code IN (8, 11, 16, 29) THEN 'retryable'
       WHEN error_code = 6 THEN 'not_found'
       WHEN error_code IS NOT NULL THEN 'fatal'
       ELSE 'ok' END AS outcome
FROM e
