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
), valid AS (
  SELECT territory_id, alert_type, TRY_CAST(year_detec AS INTEGER) AS y, TRY_CAST(month_detec AS INTEGER) AS m,
         TRY_CAST(day_detec AS INTEGER) AS d
  FROM loaded WHERE TRY_CAST(year_detec AS INTEGER) IS NOT NULL AND TRY_CAST(month_detec AS INTEGER) IS NOT NULL
), per_month AS (
  SELECT territory_id, y, m, count(*) AS n,
         list_sort(list_distinct(list(replace(alert_type, '_', ' ')) FILTER (WHERE alert_type IS NOT NULL))) AS types,
         max(d) AS max_day
  FROM valid GROUP BY ALL
), alert_stats AS (
  SELECT territory_id, n::BIGINT AS total_alerts, coalesce(array_to_string(types, ', '), '') AS description_alerts,
         CASE WHEN max_day IS NOT NULL THEN max_day::VARCHAR || '/' || m::VARCHAR || '/' || y::VARCHAR
              ELSE m::VARCHAR || '/' || y::VARCHAR END AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY territory_id ORDER BY y DESC, m DESC) AS rn FROM per_month)
  WHERE rn = 1
), hist AS (SELECT DISTINCT * FROM alert_history),
per_period AS (
  SELECT territory_id, year, month, sum(total_alerts) AS total_alerts,
         list_sort(list_distinct(list(replace(description_alerts, '_', ' ')))) AS descs
  FROM hist GROUP BY ALL
), history_stats AS (
  SELECT territory_id, total_alerts::BIGINT AS total_alerts, array_to_string(descs, ', ') AS description_alerts,
         month::INTEGER::VARCHAR || '/' || year::INTEGER::VARCHAR AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY territory_id ORDER BY year DESC, month DESC) AS rn FROM per_period)
  WHERE rn = 1
), both_stats AS (
  SELECT *, 'history' AS origin, 1 AS pri FROM history_stats
  UNION ALL
  SELECT *, 'alerts' AS origin, 0 AS pri FROM alert_stats
), parsed AS (
  SELECT *, string_split(date, '/') AS p FROM both_stats
), triples AS (
  SELECT *,
    CASE WHEN len(p) = 3 AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
              AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
           THEN [TRY_CAST(p[3] AS INTEGER), TRY_CAST(p[2] AS INTEGER), TRY_CAST(p[1] AS INTEGER)]
         WHEN len(p) = 2 AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
           THEN [TRY_CAST(p[2] AS INTEGER), TRY_CAST(p[1] AS INTEGER), 0]
         ELSE [0, 0, 0] END AS t
  FROM parsed
), chosen AS (
  SELECT territory_id, total_alerts, description_alerts, date, origin
  FROM (SELECT *, row_number() OVER (PARTITION BY territory_id ORDER BY t[1] DESC, t[2] DESC, t[3] DESC, pri DESC) AS rn
        FROM triples)
  WHERE rn = 1
)
, recips AS (
  SELECT DISTINCT territory_id, dashboard_url, unnest(recipients) AS recipient FROM territories
)
SELECT c.territory_id, r.recipient, c.total_alerts, c.date, c.description_alerts, r.dashboard_url
FROM chosen c JOIN recips r USING (territory_id)
WHERE r.recipient IS NOT NULL AND r.recipient <> ''
  AND c.territory_id IN (SELECT territory_id FROM loaded)
