WITH f AS (
  SELECT form_uid, content FROM forms WHERE source = 'epicollect'
), q AS (
  SELECT DISTINCT form_uid,
         string_split(coalesce(json_extract_string(item, '$.name'), json_extract_string(item, '$."$autoname"')), '/')[-1] AS question,
         json_extract_string(item, '$.type') AS media_type
  FROM f, unnest(CAST(json_extract(content, '$.survey') AS JSON[])) AS t(item)
  WHERE json_extract_string(item, '$.type') IN ('image', 'audio', 'video')
), p AS (
  SELECT * FROM submissions
  WHERE form_uid IN (SELECT form_uid FROM f) AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY form_uid, sub_id
                                              ORDER BY fetched_at DESC, page_file DESC, ordinal DESC) AS rn FROM p)
  WHERE rn = 1
), kv AS (
  SELECT form_uid, json_extract_string(payload, '$.ec5_uuid') AS ec5_uuid, unnest(json_keys(payload)) AS field, payload
  FROM cur
), vals AS (
  SELECT form_uid, ec5_uuid, field, json_extract(payload, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS j
  FROM kv
)
SELECT v.form_uid, v.ec5_uuid, v.field, q.media_type,
       coalesce(url_decode(nullif(regexp_extract(v.j ->> '$', '^[a-zA-Z][a-zA-Z0-9+.-]*://[^?#]*\?(?:[^#]*&)?name=([^&#]*)', 1), '')),
                v.j ->> '$') AS file_name
FROM vals v JOIN q ON q.form_uid = v.form_uid AND q.question = regexp_replace(v.field, '^[0-9]+_', '')
WHERE json_type(v.j) = 'VARCHAR' AND (v.j ->> '$') <> ''
