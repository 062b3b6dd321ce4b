WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id, doc_id ORDER BY updated_at DESC, version_id DESC) AS rn
    FROM observations 
  ) WHERE rn = 1
), lake AS (
  SELECT DISTINCT CASE WHEN contains(string_split(path, '/')[-1], '.')
                       THEN regexp_replace(string_split(path, '/')[-1], '\.[^.]*$', '')
                       ELSE string_split(path, '/')[-1] END AS stem
  FROM stored_files WHERE store = 'lake'
)
, att AS (
  SELECT project_id, string_split(u.url, '/')[-1] AS stem
  FROM cur, unnest(attachments) AS u(url) WHERE doc_type = 'observation'
), a AS (
  SELECT project_id, count(*) AS attachments, count(*) FILTER (WHERE l.stem IS NULL) AS missing_attachments
  FROM att LEFT JOIN lake l USING (stem) GROUP BY project_id
), d AS (
  SELECT project_id, count(*) FILTER (WHERE doc_type = 'observation') AS observations,
         count(*) FILTER (WHERE doc_type = 'track') AS tracks, count(*) FILTER (WHERE deleted) AS deleted
  FROM cur GROUP BY project_id
)
SELECT d.project_id, d.observations, d.tracks, d.deleted, coalesce(a.attachments, 0) AS attachments,
       coalesce(a.missing_attachments, 0) AS missing_attachments
FROM d LEFT JOIN a USING (project_id)
