-- Distinct pings, told by vehicle and time, that both sources or only one of them hold.
SELECT coalesce(f.vehicle_id, a.vehicle_id) AS vehicle_id, CAST(coalesce(f.gps_time, a.gps_time) AS DATE) AS service_date,
       count(*) FILTER (WHERE f.vehicle_id IS NOT NULL AND a.vehicle_id IS NOT NULL) AS in_both,
       count(*) FILTER (WHERE a.vehicle_id IS NULL) AS feed_only,
       count(*) FILTER (WHERE f.vehicle_id IS NULL) AS archive_only
FROM (SELECT DISTINCT vehicle_id, gps_time FROM pings WHERE NOT time_replaced) f
FULL JOIN (SELECT DISTINCT vehicle_id, gps_time FROM archive_pings) a ON f.vehicle_id = a.vehicle_id AND f.gps_time = a.gps_time
GROUP BY 1, 2
