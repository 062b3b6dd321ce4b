SELECT source_file,
       count(*) AS features,
       count(*) FILTER (WHERE alert_id IS NULL OR alert_id = '') AS missing_id,
       count(*) FILTER (WHERE geometry_type = 'GeometryCollection') AS geometry_collections,
       count(*) FILTER (WHERE geometry_type IS DISTINCT FROM 'GeometryCollection'
                        AND (coordinates IS NULL OR NOT coalesce(json_valid(coordinates), false)
                             OR json_type(coordinates) <> 'ARRAY')) AS bad_coordinates,
       CASE WHEN count(*) FILTER (WHERE geometry_type = 'GeometryCollection') > 0 THEN 'rejected'
            ELSE 'accepted' END AS status
FROM change_alerts GROUP BY source_file
