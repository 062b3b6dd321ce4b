WITH p AS (
  SELECT * FROM submissions WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY form_uid, sub_id
                                              ORDER BY fetched_at DESC, page_file DESC, ordinal DESC) AS rn FROM p)
  WHERE rn = 1
), a AS (
  SELECT DISTINCT form_uid, sub_id, unnest(CAST(json_extract(payload, '$._attachments') AS
         STRUCT(download_url VARCHAR, filename VARCHAR, mimetype VARCHAR)[])) AS a
  FROM cur WHERE json_type(json_extract(payload, '$._attachments')) = 'ARRAY'
), m AS (
  SELECT form_uid, sub_id, string_split(a.filename, '/')[-1] AS file_name, a.download_url AS url, a.mimetype,
         'datalake/survey_media/' || string_split(a.filename, '/')[-1] AS target
  FROM a
), manifest AS (
  SELECT m.*, CASE WHEN EXISTS (SELECT 1 FROM stored_files s WHERE s.store = 'lake' AND s.path = m.target)
                   THEN 'present' ELSE 'pending' END AS status
  FROM m
)
SELECT form_uid, mimetype, count(*) FILTER (WHERE status = 'present') AS present,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'pending') / count(*) AS pending_share
FROM manifest GROUP BY ALL
