WITH f AS (
  SELECT form_uid, form_name FROM forms WHERE source = 'odk'
), p AS (
  SELECT * FROM submissions
  WHERE form_uid IN (SELECT form_uid FROM f) AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), k AS (
  SELECT form_uid, json_extract_string(payload, '$.__id') AS sub_id, fetched_at, page_file, ordinal, payload,
         unnest(json_keys(payload)) AS key
  FROM p WHERE json_extract_string(payload, '$.__id') IS NOT NULL
), kv AS (
  SELECT *, json_extract(payload, '/' || replace(replace(key, '~', '~0'), '/', '~1')) AS val FROM k
), lv AS (
  SELECT form_uid, sub_id, key, val FROM (
    SELECT *, row_number() OVER (PARTITION BY form_uid, sub_id, key ORDER BY fetched_at DESC, page_file DESC, ordinal DESC) AS rn
    FROM kv)
  WHERE rn = 1
), rec AS (
  SELECT form_uid, sub_id,
         map_from_entries(list({'k': key, 'v': CASE WHEN json_type(val) = 'VARCHAR' THEN val ->> '$'
                                                     WHEN json_type(val) = 'NULL' THEN NULL ELSE val::VARCHAR END})
                          FILTER (WHERE key NOT IN ('__id', 'location'))) AS fields,
         max(CASE WHEN key = '__id' THEN val ->> '$' END) AS _id,
         max(CASE WHEN key = 'location' THEN val::VARCHAR END) AS loc
  FROM lv GROUP BY ALL
), pts AS (
  SELECT *, TRY_CAST(json_extract(loc, '$.coordinates[0]') AS DOUBLE) AS lon,
         TRY_CAST(json_extract(loc, '$.coordinates[1]') AS DOUBLE) AS lat
  FROM rec
)
SELECT p.form_uid, p._id, coalesce(p.fields, MAP()) AS fields,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN 'Point' END AS g__type,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN '[' || lon::VARCHAR || ', ' || lat::VARCHAR || ']' END AS g__coordinates,
       f.form_name AS dataset_name, 'ODK' AS data_source
FROM pts p JOIN f USING (form_uid)
