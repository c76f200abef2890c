WITH p AS (SELECT DISTINCT zip_prefix, lat, lng FROM geolocation)
SELECT zip_prefix, count(*) FILTER (WHERE (lat BETWEEN -40 AND 8 AND lng BETWEEN -80 AND -30)) AS kept_points, count(*) FILTER (WHERE NOT (lat BETWEEN -40 AND 8 AND lng BETWEEN -80 AND -30)) AS dropped_points,
  avg(lat) FILTER (WHERE (lat BETWEEN -40 AND 8 AND lng BETWEEN -80 AND -30)) AS lat, avg(lng) FILTER (WHERE (lat BETWEEN -40 AND 8 AND lng BETWEEN -80 AND -30)) AS lng
FROM p GROUP BY 1
