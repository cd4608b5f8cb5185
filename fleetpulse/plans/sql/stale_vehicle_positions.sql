SELECT vehicle_id, gps_time, CAST(date_diff('second', gps_time, (SELECT max(gps_time) FROM vehicle_latest)) AS BIGINT) AS age_s,
       line, status
FROM vehicle_latest WHERE gps_time < (SELECT max(gps_time) FROM vehicle_latest) - INTERVAL 30 MINUTE
