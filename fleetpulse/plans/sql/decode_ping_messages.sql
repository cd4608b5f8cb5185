SELECT msg_offset, arrival_time, vehicle_id, gps_time, lat, lng, speed, line, station, time_replaced, number_replaced
FROM classified WHERE reason IS NULL
