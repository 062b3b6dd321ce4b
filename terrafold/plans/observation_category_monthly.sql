WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY project_id, doc_id ORDER BY updated_at DESC, version_id DESC) AS rn
    FROM observations WHERE doc_type = 'observation'
  ) WHERE rn = 1
)
SELECT c.project_id, substr(c.created_at, 1, 7) AS month, coalesce(p.name, 'uncategorized') AS category,
       count(*) AS observations, count(*) FILTER (WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL) AS with_location
FROM cur c LEFT JOIN presets p ON p.project_id = c.project_id AND p.preset_doc_id = c.preset_doc_id
WHERE NOT coalesce(c.deleted, false)
GROUP BY ALL
