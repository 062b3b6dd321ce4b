SELECT f.territory_id, f.alert_kind, f.latitude, f.longitude, f.alert_date, f.confidence, f.fetched_at
FROM forest_alerts f JOIN territories t ON t.territory_id = f.territory_id
WHERE f.longitude BETWEEN t.min_lon AND t.max_lon AND f.latitude BETWEEN t.min_lat AND t.max_lat
  AND f.alert_date <> '' AND TRY_CAST(f.alert_date AS DATE) >= DATE '2024-07-01'
