WITH p AS (
  SELECT form_uid, sub_id, fetched_at, page_file, ordinal, payload FROM submissions
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), k AS (
  SELECT form_uid, sub_id, fetched_at, page_file, ordinal, payload, unnest(json_keys(payload)) AS key FROM p
), kv AS (
  SELECT *, json_extract(payload, '/' || replace(replace(key, '~', '~0'), '/', '~1'))::VARCHAR AS val FROM k
), last_value AS (
  SELECT form_uid, sub_id, key, val FROM (
    SELECT *, row_number() OVER (PARTITION BY form_uid, sub_id, key
                                 ORDER BY fetched_at DESC, page_file DESC, ordinal DESC) AS rn FROM kv)
  WHERE rn = 1
), state AS (
  SELECT form_uid, sub_id, map_from_entries(list({'k': key, 'v': val})) AS fields FROM last_value GROUP BY ALL
)
SELECT s.form_uid, s.sub_id, s.fields, v.versions, v.last_fetched_at
FROM state s JOIN (SELECT form_uid, sub_id, count(DISTINCT payload) AS versions, max(fetched_at) AS last_fetched_at
                   FROM p GROUP BY ALL) v USING (form_uid, sub_id)
