WITH c AS (
  SELECT 'territories' AS t, count(*) AS n FROM territories
  UNION ALL SELECT 'forms' AS t, count(*) AS n FROM forms
  UNION ALL SELECT 'presets' AS t, count(*) AS n FROM presets
  UNION ALL SELECT 'submissions' AS t, count(*) AS n FROM submissions
  UNION ALL SELECT 'observations' AS t, count(*) AS n FROM observations
  UNION ALL SELECT 'change_alerts' AS t, count(*) AS n FROM change_alerts
  UNION ALL SELECT 'alert_history' AS t, count(*) AS n FROM alert_history
  UNION ALL SELECT 'forest_alerts' AS t, count(*) AS n FROM forest_alerts
  UNION ALL SELECT 'patrol_files' AS t, count(*) AS n FROM patrol_files
  UNION ALL SELECT 'stored_files' AS t, count(*) AS n FROM stored_files
  UNION ALL SELECT 'posted_alerts' AS t, count(*) AS n FROM posted_alerts
  UNION ALL SELECT 'portal_users' AS t, count(*) AS n FROM portal_users
), warehouse AS (
  SELECT count(*)::INTEGER AS tables_total, sum(n)::BIGINT AS records_total,
         count(*) FILTER (WHERE lower(t) LIKE '%mapeo%')::INTEGER AS tables_mapeo,
         coalesce(sum(n) FILTER (WHERE lower(t) LIKE '%mapeo%'), 0)::BIGINT AS records_mapeo,
         count(*) FILTER (WHERE lower(t) LIKE '%alerts%' AND lower(t) NOT LIKE '%metadata%')::INTEGER AS tables_alerts,
         coalesce(sum(n) FILTER (WHERE lower(t) LIKE '%alerts%' AND lower(t) NOT LIKE '%metadata%'), 0)::BIGINT AS records_alerts
  FROM c
), lake AS (
  SELECT count(*) AS file_count,
         round_even(coalesce(sum(length), 0) / 1048576.0, 2)::DECIMAL(18,2) AS data_size_mb,
         count(*) FILTER (WHERE starts_with(path, 'datalake/field_media/')) AS field_media_files,
         round_even(coalesce(sum(length) FILTER (WHERE starts_with(path, 'datalake/field_media/')), 0) / 1048576.0, 2)::DECIMAL(18,2)
           AS field_media_size_mb
  FROM stored_files WHERE store = 'lake'
), users AS (
  SELECT count(*) AS users,
         count(*) FILTER (WHERE last_login >= TIMESTAMPTZ '2024-12-31 00:00:00+00' - INTERVAL 30 DAY
                          AND last_login <= TIMESTAMPTZ '2024-12-31 00:00:00+00') AS users_signed_in_past_30_days,
         coalesce(sum(coalesce(logins_count, 0)), 0)::BIGINT AS logins
  FROM portal_users
)
SELECT '20241231' AS _id, DATE '2024-12-31' AS date,
       (SELECT count(DISTINCT project_id) FROM presets)::INTEGER AS comapeo__project_count,
       lake.field_media_size_mb AS comapeo__data_size_mb,
       warehouse.tables_total AS warehouse__tables_total, warehouse.records_total AS warehouse__records_total,
       warehouse.tables_alerts AS warehouse__tables_alerts, warehouse.records_alerts AS warehouse__records_alerts,
       lake.file_count AS datalake__file_count, lake.data_size_mb AS datalake__data_size_mb,
       users.users AS users__users, users.users_signed_in_past_30_days AS users__signed_in_30_days,
       users.logins AS users__logins
FROM warehouse, lake, users
