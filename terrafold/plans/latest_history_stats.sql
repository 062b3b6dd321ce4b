WITH hist AS (SELECT DISTINCT * FROM alert_history),
per_period AS (
  SELECT territory_id, year, month, sum(total_alerts) AS total_alerts,
         list_sort(list_distinct(list(replace(description_alerts, '_', ' ')))) AS descs
  FROM hist GROUP BY ALL
), history_stats AS (
  SELECT territory_id, total_alerts::BIGINT AS total_alerts, array_to_string(descs, ', ') AS description_alerts,
         month::INTEGER::VARCHAR || '/' || year::INTEGER::VARCHAR AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY territory_id ORDER BY year DESC, month DESC) AS rn FROM per_period)
  WHERE rn = 1
)
SELECT * FROM history_stats
