WITH r AS (
  SELECT *, regexp_replace(alert_date || latitude::VARCHAR || longitude::VARCHAR, '[^0-9]', '', 'g') AS alert_id
  FROM forest_alerts WHERE alert_date IS NOT NULL AND alert_date <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY fetched_at DESC, alert_kind DESC, confidence DESC,
                                        territory_id DESC, latitude DESC, longitude DESC) AS rn
  FROM r
), keyed AS (
  SELECT alert_id, territory_id, alert_kind AS alert_type,
         CASE confidence WHEN 'n' THEN 'nominal' WHEN 'l' THEN 'low' WHEN 'h' THEN 'high' ELSE confidence END AS confidence,
         alert_date AS date_start_t0, alert_date AS date_end_t0, alert_date AS date_start_t1, alert_date AS date_end_t1,
         lpad(split_part(alert_date, '-', 1), 4, '0') AS year_detec,
         lpad(split_part(alert_date, '-', 2), 2, '0') AS month_detec,
         lpad(split_part(alert_date, '-', 3), 2, '0') AS day_detec,
         'Point' AS g__type, '[' || longitude::VARCHAR || ', ' || latitude::VARCHAR || ']' AS g__coordinates,
         'Global Forest Watch' AS data_source, longitude, latitude
  FROM ranked WHERE rn = 1
)
SELECT alert_id,
       json_object('type', 'Feature', 'id', alert_id,
                   'geometry', json_object('type', 'Point', 'coordinates', [longitude, latitude]),
                   'properties', json_object('alert_id', alert_id, 'alert_type', alert_type, 'confidence', confidence,
                       'date_start_t0', date_start_t0, 'date_end_t0', date_end_t0, 'date_start_t1', date_start_t1,
                       'date_end_t1', date_end_t1, 'year_detec', year_detec, 'month_detec', month_detec,
                       'day_detec', day_detec, 'data_source', data_source))::VARCHAR AS line
FROM keyed
