SELECT vehicle_id, min(gps_time) AS started_at, max(gps_time) AS ended_at, max(speed) AS top_speed, count(*) AS ping_count
FROM (SELECT *, sum(starts) OVER (PARTITION BY vehicle_id ORDER BY gps_time, speed ROWS UNBOUNDED PRECEDING) AS episode
      FROM (SELECT vehicle_id, gps_time, speed,
                   CASE WHEN lag(speed) OVER w > 60 AND gps_time - lag(gps_time) OVER w < INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS starts
            FROM pings WINDOW w AS (PARTITION BY vehicle_id ORDER BY gps_time, speed)))
WHERE speed > 60 GROUP BY vehicle_id, episode
