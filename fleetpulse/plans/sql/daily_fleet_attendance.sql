SELECT coalesce(p.day, s.day) AS service_date, count(s.vehicle_id) AS rostered,
       count(*) FILTER (WHERE p.vehicle_id IS NOT NULL AND s.vehicle_id IS NOT NULL) AS reported,
       count(*) FILTER (WHERE p.vehicle_id IS NULL) AS offline, count(*) FILTER (WHERE s.vehicle_id IS NULL) AS unlisted
FROM (SELECT DISTINCT CAST(gps_time AS DATE) AS day, vehicle_id FROM pings) p
FULL JOIN in_service s ON s.day = p.day AND s.vehicle_id = p.vehicle_id
GROUP BY 1
