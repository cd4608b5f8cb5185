WITH w AS (
  SELECT *, make_timestamp((epoch_us(gps_time) // 60000000) * 60000000) AS window_start FROM archive_pings
), last AS (
  SELECT window_start, vehicle_id, speed FROM w
  QUALIFY row_number() OVER (PARTITION BY window_start, vehicle_id ORDER BY gps_time DESC, speed DESC) = 1
), status AS (
  SELECT window_start, count(*) AS online_count, count(*) FILTER (WHERE speed > 0) AS moving FROM last GROUP BY 1
), speed AS (
  SELECT window_start, avg(speed) AS avg_speed FROM w WHERE speed > 0 GROUP BY 1
)
SELECT s.window_start, s.window_start + INTERVAL 60 SECOND AS window_end, online_count, moving,
       online_count - moving AS parking, 90 - online_count AS offline, avg_speed,
       CASE WHEN avg_speed > 35 THEN '通畅' WHEN avg_speed >= 25 THEN '缓行' WHEN avg_speed < 25 THEN '拥堵' END
         AS traffic_status
FROM status s LEFT JOIN speed USING (window_start)
