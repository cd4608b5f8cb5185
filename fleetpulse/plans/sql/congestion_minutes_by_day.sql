SELECT CAST(window_start AS DATE) AS service_date, traffic_status, count(*) AS window_count
FROM (
  SELECT make_timestamp((epoch_us(gps_time) // 60000000) * 60000000) AS window_start,
         CASE WHEN avg(speed) > 35 THEN '通畅' WHEN avg(speed) >= 25 THEN '缓行' ELSE '拥堵' END AS traffic_status
  FROM pings WHERE speed > 0 GROUP BY 1
) GROUP BY 1, 2
