WITH e AS (
  SELECT latitude, longitude, 6378137.0 * radians(longitude) AS x,
         6378137.0 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS y
  FROM forest_alerts
)
SELECT latitude, longitude, 'Point' AS g__type, degrees(x / 6378137.0) AS lon,
       degrees(atan((exp(y / 6378137.0) - exp(-y / 6378137.0)) / 2)) AS lat
FROM e
