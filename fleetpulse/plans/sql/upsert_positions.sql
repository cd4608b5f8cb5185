-- Reporting vehicles take their latest ping (BD-09, status, arrival time); other stored rows stay.
WITH updates AS (
  SELECT vehicle_id, bd_lat AS lat, bd_lng AS lng, speed, line,
         CASE WHEN speed > 0 THEN 'moving' ELSE 'parking' END AS status, gps_time, arrival_time AS updated_at
  FROM bd09
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY gps_time DESC, msg_offset DESC) = 1
)
SELECT * FROM updates
UNION ALL
SELECT vehicle_id, lat, lng, speed, line, status, gps_time, updated_at FROM vehicle_latest
WHERE vehicle_id NOT IN (SELECT vehicle_id FROM updates)
