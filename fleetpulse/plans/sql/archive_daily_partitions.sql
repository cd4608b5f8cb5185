SELECT vehicle_id, gps_time, lat, lng, speed, line, station, CAST(gps_time AS DATE) AS service_date FROM archive_pings
