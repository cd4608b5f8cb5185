SELECT vehicle_id AS plate, speed, alert_type, gps_time AS alert_time, bd_lng AS lng, bd_lat AS lat, line
FROM (SELECT *, CASE WHEN speed > 60 THEN '超速' ELSE '低速' END AS alert_type
      FROM archive_bd09 WHERE speed > 60 OR (speed > 0 AND speed < 20)) a
WHERE NOT EXISTS (SELECT 1 FROM alert_history h WHERE h.plate = a.vehicle_id AND h.alert_time = a.gps_time
                  AND h.alert_type = a.alert_type AND h.speed = a.speed)
QUALIFY row_number() OVER (PARTITION BY vehicle_id, gps_time, alert_type, speed ORDER BY lat, lng, line) = 1
