WITH flagged AS (
  SELECT *, max(CASE WHEN geometry_type = 'GeometryCollection' THEN 1 ELSE 0 END)
              OVER (PARTITION BY source_file) AS file_gc
  FROM change_alerts
), kept AS (
  SELECT * FROM flagged WHERE file_gc = 0 AND alert_id IS NOT NULL AND alert_id <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY alert_id
                               ORDER BY source_file DESC, "count" DESC, confidence DESC NULLS LAST,
                                        territory_id DESC NULLS LAST, alert_type DESC NULLS LAST,
                                        date_start_t0 DESC NULLS LAST, date_end_t0 DESC NULLS LAST,
                                        date_start_t1 DESC NULLS LAST, date_end_t1 DESC NULLS LAST,
                                        day_detec DESC NULLS LAST, month_detec DESC NULLS LAST,
                                        year_detec DESC NULLS LAST, basin_id DESC NULLS LAST, grid DESC NULLS LAST,
                                        label DESC NULLS LAST, area_alert_ha DESC NULLS LAST,
                                        length_alert_km DESC NULLS LAST, sat_detect_prefix DESC NULLS LAST,
                                        sat_viz_prefix DESC NULLS LAST, satellite DESC NULLS LAST,
                                        territory_name DESC NULLS LAST, geometry_type DESC NULLS LAST,
                                        coordinates DESC NULLS LAST) AS rn
  FROM kept
), hashed AS (
  SELECT *, sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(alert_id)) AS h FROM ranked WHERE rn = 1
), loaded AS (
  SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-'
         || lower(printf('%x', (('0x' || substr(h, 17, 1))::INTEGER & 3) | 8)) || substr(h, 18, 3) || '-'
         || substr(h, 21, 12) AS _id,
         alert_id, territory_id, alert_type, date_start_t0, date_end_t0, date_start_t1, date_end_t1,
         day_detec, month_detec, year_detec, basin_id, "count", grid, label, area_alert_ha, length_alert_km,
         confidence, geometry_type AS g__type, coordinates AS g__coordinates, source_file AS source_file_name
  FROM hashed
)
, a AS (
  SELECT territory_id, TRY_CAST(year_detec AS INTEGER) AS year, TRY_CAST(month_detec AS INTEGER) AS month,
         alert_id, area_alert_ha, NULL::BIGINT AS reported, replace(alert_type, '_', ' ') AS kind
  FROM loaded
  WHERE TRY_CAST(year_detec AS INTEGER) IS NOT NULL AND TRY_CAST(month_detec AS INTEGER) IS NOT NULL
), h AS (
  SELECT territory_id, year::INTEGER AS year, month::INTEGER AS month, NULL AS alert_id, NULL::DOUBLE AS area_alert_ha,
         total_alerts AS reported, replace(description_alerts, '_', ' ') AS kind
  FROM (SELECT DISTINCT territory_id, type_alert, month, year, total_alerts, description_alerts,
               CASE WHEN isnan(confidence) THEN NULL ELSE confidence END AS confidence, source_file
        FROM alert_history)
)
SELECT territory_id, year, month, count(DISTINCT alert_id) AS loaded_alerts, sum(area_alert_ha) AS loaded_area_ha,
       sum(reported)::BIGINT AS reported_alerts,
       array_to_string(list_sort(list_distinct(list(kind) FILTER (WHERE kind IS NOT NULL))), ', ') AS types
FROM (SELECT * FROM a UNION ALL SELECT * FROM h)
GROUP BY territory_id, year, month
