SELECT vehicle_id, gps_time, lat, lng, speed, line, station FROM archive_classified WHERE reason IS NULL
