WITH p AS (
  SELECT form_uid, sub_id, fetched_at, page_file, ordinal, payload FROM submissions
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), k AS (
  SELECT form_uid, sub_id, fetched_at, page_file, ordinal, payload, unnest(json_keys(payload)) AS key FROM p
), kv AS (
  SELECT *, json_extract(payload, '/' || replace(replace(key, '~', '~0'), '/', '~1')) AS val FROM k
), last_json AS (
  SELECT form_uid, sub_id, key, arg_max(val, (fetched_at, page_file, ordinal)) AS val FROM kv GROUP BY ALL
), lv AS (
  SELECT form_uid, sub_id, key,
         CASE WHEN json_type(val) = 'VARCHAR' THEN val ->> '$' WHEN json_type(val) = 'NULL' THEN NULL ELSE val::VARCHAR END AS txt
  FROM last_json
), headers AS (
  SELECT form_uid, list_sort(list(DISTINCT key) FILTER (WHERE key <> '_id')) AS cols FROM lv GROUP BY form_uid
), recs AS (
  SELECT form_uid, sub_id, map_from_entries(list({'k': key, 'v': txt})) AS m FROM lv GROUP BY ALL
)
SELECT r.form_uid, r.sub_id::VARCHAR AS _id,
       array_to_string(list_transform(['_id'] || h.cols,
         lambda c: CASE WHEN regexp_matches(c, '[,"\r\n]') THEN '"' || replace(c, '"', '""') || '"' ELSE c END), ',') AS header,
       array_to_string(list_transform([r.sub_id::VARCHAR] || list_transform(h.cols, lambda c: coalesce(r.m[c], '')),
         lambda t: CASE WHEN regexp_matches(t, '[,"\r\n]') THEN '"' || replace(t, '"', '""') || '"' ELSE t END), ',') AS line
FROM recs r JOIN headers h USING (form_uid)
