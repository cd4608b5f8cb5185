SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end,
       count(*) FILTER (WHERE speed > 0) AS moving, count(*) FILTER (WHERE NOT speed > 0) AS parking,
       90 - count(*) AS offline
FROM (
  SELECT window_start, vehicle_id, speed
  FROM (SELECT *, make_timestamp((epoch_us(gps_time) // 60000000) * 60000000) AS window_start FROM pings)
  QUALIFY row_number() OVER (PARTITION BY window_start, vehicle_id ORDER BY gps_time DESC, msg_offset DESC) = 1
) GROUP BY window_start
