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
, alerts AS (SELECT DISTINCT alert_id FROM loaded),
src AS (SELECT DISTINCT project_id, source_id FROM posted_alerts WHERE source_id IS NOT NULL),
per AS (
  SELECT project_id,
         count(*) FILTER (WHERE source_id IN (SELECT alert_id FROM alerts)) AS delivered,
         count(*) FILTER (WHERE source_id NOT IN (SELECT alert_id FROM alerts)) AS foreign_posts
  FROM src GROUP BY project_id
), last AS (SELECT project_id, max(posted_at) AS last_posted_at FROM posted_alerts GROUP BY project_id)
SELECT l.project_id, coalesce(p.delivered, 0) AS delivered,
       (SELECT count(*) FROM alerts) - coalesce(p.delivered, 0) AS pending,
       coalesce(p.foreign_posts, 0) AS foreign_posts, l.last_posted_at
FROM last l LEFT JOIN per p USING (project_id)
