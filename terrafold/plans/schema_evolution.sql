WITH p AS (SELECT * FROM submissions WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
k AS (SELECT form_uid, CAST(fetched_at AS DATE) AS load_date, unnest(json_keys(payload)) AS key FROM p),
f AS (SELECT form_uid, key, min(load_date) AS load_date FROM k GROUP BY ALL),
d AS (SELECT form_uid, load_date, list_sort(list(key)) AS added_columns FROM f GROUP BY ALL)
SELECT form_uid, load_date, added_columns,
       sum(len(added_columns)) OVER (PARTITION BY form_uid ORDER BY load_date ROWS UNBOUNDED PRECEDING)::BIGINT AS columns_after
FROM d
