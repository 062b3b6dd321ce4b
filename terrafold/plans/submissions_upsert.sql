WITH p AS (
  SELECT form_uid, sub_id, fetched_at, page_file, ordinal, payload,
         fetched_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AS is_batch
  FROM submissions WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), k AS (
  SELECT *, unnest(json_keys(payload)) AS key FROM p
), kv AS (
  SELECT *, json_extract(payload, '/' || replace(replace(key, '~', '~0'), '/', '~1'))::VARCHAR AS val FROM k
), lv AS (
  SELECT form_uid, sub_id, is_batch, key, val FROM (
    SELECT *, row_number() OVER (PARTITION BY form_uid, sub_id, is_batch, key
                                 ORDER BY fetched_at DESC, page_file DESC, ordinal DESC) AS rn FROM kv)
  WHERE rn = 1
), ids AS (SELECT DISTINCT form_uid, sub_id, is_batch FROM p)
, per_id AS (
  SELECT form_uid, sub_id,
         bool_or(is_batch) AS in_batch, bool_or(NOT is_batch) AS in_target
  FROM ids GROUP BY ALL
), diff AS (
  SELECT b.form_uid, b.sub_id, bool_or(t.key IS NULL OR t.val IS DISTINCT FROM b.val) AS differs
  FROM lv b LEFT JOIN lv t ON t.form_uid = b.form_uid AND t.sub_id = b.sub_id AND t.key = b.key AND NOT t.is_batch
  WHERE b.is_batch GROUP BY ALL
)
SELECT i.form_uid,
       count(*) FILTER (WHERE in_batch AND NOT in_target) AS inserted,
       count(*) FILTER (WHERE in_batch AND in_target AND d.differs) AS updated,
       count(*) FILTER (WHERE in_batch AND in_target AND NOT d.differs) AS unchanged,
       count(*) AS total_rows
FROM per_id i LEFT JOIN diff d USING (form_uid, sub_id)
GROUP BY i.form_uid
