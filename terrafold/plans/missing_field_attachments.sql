WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id, doc_id ORDER BY updated_at DESC, version_id DESC) AS rn
    FROM observations WHERE doc_type = 'observation'
  ) WHERE rn = 1
), lake AS (
  SELECT DISTINCT CASE WHEN contains(string_split(path, '/')[-1], '.')
                       THEN regexp_replace(string_split(path, '/')[-1], '\.[^.]*$', '')
                       ELSE string_split(path, '/')[-1] END AS stem
  FROM stored_files WHERE store = 'lake'
)
, att AS (
  SELECT project_id, doc_id, u.pos, u.url, string_split(u.url, '/')[-1] AS stem
  FROM cur, unnest(attachments) WITH ORDINALITY AS u(url, pos)
), st AS (
  SELECT a.*, l.stem IS NOT NULL AS present FROM att a LEFT JOIN lake l ON l.stem = a.stem
)
SELECT project_id, doc_id, count(*) AS n_attachments, count(*) FILTER (WHERE NOT present) AS n_missing,
       string_agg(url, '; ' ORDER BY pos) FILTER (WHERE NOT present) AS missing_urls
FROM st GROUP BY project_id, doc_id HAVING count(*) FILTER (WHERE NOT present) > 0
