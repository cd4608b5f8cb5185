SELECT row_number() OVER (ORDER BY gps_time, vehicle_id, lat, lng, speed, line, station) AS seq,
       vehicle_id, gps_time, lat, lng, speed, line, station
FROM archive_pings
