WITH p AS (SELECT * FROM submissions WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
k AS (SELECT form_uid, unnest(json_keys(payload)) AS key FROM p UNION SELECT DISTINCT form_uid, '_id' FROM p)
SELECT form_uid, (SELECT count(DISTINCT sub_id) FROM p WHERE p.form_uid = c.form_uid) AS n_rows,
       len(column_names)::INTEGER AS n_columns, column_names
FROM (SELECT form_uid, list_sort(list_distinct(list(key))) AS column_names FROM k GROUP BY form_uid) c
