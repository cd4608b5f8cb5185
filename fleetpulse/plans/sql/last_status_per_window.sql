SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, vehicle_id,
       gps_time AS last_gps_time, speed AS last_speed,
       CASE WHEN speed > 0 THEN 'moving' ELSE 'parking' END AS status
FROM (SELECT *, make_timestamp((epoch_us(gps_time) // 60000000) * 60000000) AS window_start FROM pings)
QUALIFY row_number() OVER (PARTITION BY window_start, vehicle_id ORDER BY gps_time DESC, msg_offset DESC) = 1
