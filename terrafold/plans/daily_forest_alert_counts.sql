WITH pairs AS (SELECT DISTINCT territory_id, alert_kind FROM forest_alerts),
days AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2024-09-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
alerts AS (
  SELECT DISTINCT territory_id, alert_kind, latitude, longitude, alert_date
  FROM forest_alerts WHERE alert_date IS NOT NULL AND alert_date <> ''
), n AS (
  SELECT territory_id, alert_kind, TRY_CAST(alert_date AS DATE) AS d, count(*) AS c FROM alerts GROUP BY ALL
)
SELECT p.territory_id, p.alert_kind || '_' || strftime(days.d, '%Y_%m_%d') AS _id,
       year(days.d)::SMALLINT AS year, month(days.d)::SMALLINT AS month, day(days.d)::SMALLINT AS day,
       coalesce(n.c, 0)::BIGINT AS total_alerts,
       CASE WHEN p.alert_kind = 'viirs_fire' THEN 'fires' ELSE 'deforestation' END AS description_alerts,
       p.alert_kind AS type_alert, 'Global Forest Watch' AS data_source
FROM pairs p CROSS JOIN days
LEFT JOIN n ON n.territory_id = p.territory_id AND n.alert_kind = p.alert_kind AND n.d = days.d
