WITH b AS (SELECT path, length, md5 FROM stored_files WHERE store = 'bucket'),
l AS (SELECT substr(path, 17) AS path, md5 FROM stored_files WHERE store = 'lake' AND starts_with(path, 'datalake/alerts/'))
SELECT b.path,
       CASE WHEN l.path IS NULL THEN 'new'
            WHEN l.md5 IS NULL OR b.md5 IS NULL OR lower(l.md5) <> lower(hex(from_base64(b.md5))) THEN 'changed' END AS reason,
       b.length
FROM b LEFT JOIN l ON l.path = b.path
WHERE l.path IS NULL OR l.md5 IS NULL OR b.md5 IS NULL OR lower(l.md5) <> lower(hex(from_base64(b.md5)))
