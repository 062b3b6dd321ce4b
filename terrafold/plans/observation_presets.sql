SELECT o.version_id, o.doc_id, o.project_id, p.name AS category, p.terms, p.color, p.preset_doc_id IS NOT NULL AS has_preset
FROM observations o LEFT JOIN presets p ON p.project_id = o.project_id AND p.preset_doc_id = o.preset_doc_id
WHERE o.doc_type = 'observation'
