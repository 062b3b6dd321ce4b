WITH ranked AS (
  SELECT project_id, row_number() OVER (ORDER BY count(*) DESC, project_id ASC) AS r FROM observations GROUP BY project_id
)
SELECT doc_id, version_id, project_id, doc_type, updated_at FROM observations
WHERE project_id NOT IN (SELECT project_id FROM ranked WHERE r IN (2, 3))
