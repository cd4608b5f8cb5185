SELECT line, CAST(gps_time AS DATE) AS service_date, count(DISTINCT vehicle_id) AS vehicle_count,
       count(*) AS ping_count, avg(speed) FILTER (WHERE speed > 0) AS avg_moving_speed,
       count(*) FILTER (WHERE speed > 60) AS over_speed_pings,
       count(*) FILTER (WHERE speed > 0 AND speed < 20) AS low_speed_pings
FROM pings GROUP BY 1, 2
