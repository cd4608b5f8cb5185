SELECT vehicle_id, CAST(gps_time AS DATE) AS service_date, coalesce(sum(km), 0) AS distance_km, count(*) AS position_count
FROM (SELECT vehicle_id, gps_time, 2 * 6371 * asin(sqrt(least(CASE WHEN lag(lat) OVER w IS NOT NULL THEN 1 END, sin(radians(lat - lag(lat) OVER w) / 2) ** 2
             + cos(radians(lat)) * cos(radians(lag(lat) OVER w)) * sin(radians(lng - lag(lng) OVER w) / 2) ** 2))) AS km
      FROM (SELECT DISTINCT vehicle_id, gps_time, lat, lng FROM archive_pings
            WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0))
      WINDOW w AS (PARTITION BY vehicle_id, CAST(gps_time AS DATE) ORDER BY gps_time, lat, lng))
GROUP BY 1, 2
