SELECT msg_offset, gps_time AS alert_time,
       CASE WHEN speed > 60 THEN '超速' ELSE '低速' END AS alert_type,
       vehicle_id AS plate, speed, line, bd_lng AS lng, bd_lat AS lat
FROM bd09 WHERE speed > 60 OR (speed > 0 AND speed < 20)
