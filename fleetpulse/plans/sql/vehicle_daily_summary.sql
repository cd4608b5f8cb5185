SELECT vehicle_id, CAST(gps_time AS DATE) AS service_date, count(*) AS ping_count,
       min(gps_time) AS first_gps_time, max(gps_time) AS last_gps_time,
       count(*) FILTER (WHERE speed > 0) AS moving_pings, max(speed) AS max_speed,
       count(*) FILTER (WHERE speed > 60) AS over_speed_pings,
       count(*) FILTER (WHERE speed > 0 AND speed < 20) AS low_speed_pings,
       count(DISTINCT line) FILTER (WHERE line <> '未知') AS line_count
FROM pings GROUP BY 1, 2
