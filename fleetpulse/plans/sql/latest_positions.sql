SELECT vehicle_id, gps_time, bd_lat AS lat, bd_lng AS lng, speed, line,
       CASE WHEN speed > 0 THEN 'moving' ELSE 'parking' END AS status
FROM bd09
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY gps_time DESC, msg_offset DESC) = 1
