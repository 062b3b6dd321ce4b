WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id, doc_id ORDER BY updated_at DESC, version_id DESC) AS rn
    FROM observations WHERE doc_type = 'track'
  ) WHERE rn = 1
)
, pts AS (
  SELECT project_id, doc_id,
         [x FOR x IN coalesce(CAST(json_extract(coalesce(locations, '[]'), '$[*]') AS JSON[]), [])
            IF TRY_CAST(json_extract(x, '$.coords.longitude') AS DOUBLE) IS NOT NULL
           AND TRY_CAST(json_extract(x, '$.coords.latitude') AS DOUBLE) IS NOT NULL] AS p
  FROM cur
)
SELECT project_id, doc_id,
       CASE WHEN len(p) > 0 THEN 'LineString' END AS g__type,
       CASE WHEN len(p) > 0 THEN '[' || array_to_string([
            '[' || CAST(json_extract(x, '$.coords.longitude') AS DOUBLE)::VARCHAR || ', '
                || CAST(json_extract(x, '$.coords.latitude') AS DOUBLE)::VARCHAR || ']' FOR x IN p], ', ') || ']' END
         AS g__coordinates,
       '[' || array_to_string([coalesce(json_extract(x, '$.timestamp')::VARCHAR, 'null') FOR x IN p], ', ') || ']'
         AS timestamps,
       len(p)::BIGINT AS n_points
FROM pts
