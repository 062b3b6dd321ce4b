WITH h AS (
  SELECT territory_id, type_alert, month, year, total_alerts, description_alerts,
         CASE WHEN isnan(confidence) THEN NULL ELSE confidence END AS confidence, source_file
  FROM alert_history
  WHERE year > 2024 OR (year = 2024 AND month >= 6)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY territory_id, month, year, description_alerts, confidence
                               ORDER BY source_file DESC, total_alerts DESC, type_alert DESC) AS rn
  FROM h
)
SELECT md5('{"territory_id":' || coalesce(territory_id::VARCHAR, 'null') || ',"month":' || coalesce(month::VARCHAR, 'null')
           || ',"year":' || coalesce(year::VARCHAR, 'null') || ',"description_alerts":' || coalesce(to_json(description_alerts)::VARCHAR, 'null')
           || ',"confidence":' || coalesce(confidence::VARCHAR, 'null') || '}') AS _id,
       territory_id, type_alert, month, year, total_alerts, description_alerts, confidence::FLOAT AS confidence,
       'history' AS data_source
FROM ranked WHERE rn = 1
