SELECT CAST(row_number() OVER (ORDER BY arrival_time DESC, msg_offset DESC) AS INTEGER) AS position,
       msg_offset, alert_time, alert_type, plate, speed, line, lng, lat
FROM (
  SELECT msg_offset, arrival_time, gps_time AS alert_time, CASE WHEN speed > 60 THEN '超速' ELSE '低速' END AS alert_type,
         vehicle_id AS plate, speed, line, bd_lng AS lng, bd_lat AS lat
  FROM bd09 WHERE speed > 60 OR (speed > 0 AND speed < 20)
) ORDER BY arrival_time DESC, msg_offset DESC LIMIT 50
