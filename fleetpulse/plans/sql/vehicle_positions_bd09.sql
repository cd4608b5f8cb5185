SELECT msg_offset, vehicle_id, gps_time, bd_lng AS lng, bd_lat AS lat, speed, line,
       CASE WHEN speed > 0 THEN 'moving' ELSE 'parking' END AS status,
       CASE WHEN speed > 0 THEN 'green' ELSE 'red' END AS color
FROM bd09
