SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, coalesce(any_value(rostered), 0) AS rostered,
       count(s.vehicle_id) AS reporting, coalesce(any_value(rostered), 0) - count(s.vehicle_id) AS offline,
       count(*) - count(s.vehicle_id) AS unlisted
FROM (SELECT DISTINCT date_trunc('minute', gps_time) AS window_start, CAST(gps_time AS DATE) AS day, vehicle_id FROM pings) p
LEFT JOIN in_service s ON s.day = p.day AND s.vehicle_id = p.vehicle_id
LEFT JOIN (SELECT day, count(*) AS rostered FROM in_service GROUP BY day) d ON d.day = p.day
GROUP BY window_start
