SELECT plate, gps_time, lng, lat, speed, line, color FROM snapshot_rows
