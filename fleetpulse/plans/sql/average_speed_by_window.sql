SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, avg_speed,
       CASE WHEN avg_speed > 35 THEN '通畅' WHEN avg_speed >= 25 THEN '缓行' ELSE '拥堵' END AS traffic_status,
       moving_pings
FROM (
  SELECT make_timestamp((epoch_us(gps_time) // 60000000) * 60000000) AS window_start,
         avg(speed) AS avg_speed, count(*) AS moving_pings
  FROM pings WHERE speed > 0 GROUP BY 1
)
