WITH b AS (SELECT path, string_split(path, '/') AS p FROM stored_files WHERE store = 'bucket'),
f AS (
  SELECT path, p, TRY_CAST(p[3] AS INTEGER) AS year, TRY_CAST(p[4] AS INTEGER) AS month, p[len(p)] AS fname
  FROM b
  WHERE (lower(path) LIKE '%.geojson' OR lower(path) LIKE '%.tif' OR lower(path) LIKE '%.tiff')
    AND len(p) >= 4
), g AS (
  SELECT *, regexp_replace(fname, '\.[^.]*$', '') AS stem, lower(regexp_extract(fname, '\.([^./]*)$', 1)) AS ext
  FROM f WHERE year IS NOT NULL AND month IS NOT NULL AND (year > 2024 OR (year = 2024 AND month >= 9))
), h AS (
  SELECT *, string_split(stem, '_')[-1] AS alert_id FROM g
)
SELECT path, TRY_CAST(p[1] AS BIGINT) AS territory_id, year, month, alert_id,
       CASE WHEN ext = 'geojson' THEN 'vector' ELSE 'raster' END AS kind,
       p[1] || '/' || p[3] || '/' || p[4] || '/' || alert_id || CASE WHEN ext = 'geojson' THEN '' ELSE '/images' END
         AS target_dir
FROM h
