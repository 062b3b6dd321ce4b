WITH u AS (SELECT DISTINCT project_id, doc_id, unnest(attachments) AS url FROM observations),
p AS (SELECT *, regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path FROM u),
n AS (SELECT *, string_split(path, '/')[-1] AS name FROM p)
SELECT project_id, doc_id, url,
       CASE WHEN contains(name, '.') THEN name
            ELSE name || CASE WHEN contains(path, '/photo/') THEN '.jpg' WHEN contains(path, '/audio/') THEN '.m4a'
                              WHEN contains(path, '/icon/') THEN '.png' ELSE '' END END AS file_name
FROM n
