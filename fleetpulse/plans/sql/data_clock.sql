SELECT gps_time AS latest_gps_time FROM pings ORDER BY arrival_time DESC, msg_offset DESC LIMIT 1
