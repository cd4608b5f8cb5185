-- Nearest archive ping per instant and vehicle within 30 s, reprojected, for every instant in `instants`.
SELECT "at", vehicle_id AS plate, gps_time, bd_lng AS lng, bd_lat AS lat, speed,
       regexp_replace(line, '路$', '') AS line, CASE WHEN speed > 0 THEN 'green' ELSE 'red' END AS color
FROM (
  SELECT i.at AS "at", p.*, p.lat AS wgs_lat, p.lng AS wgs_lng, p.line AS wgs_line
  FROM instants i JOIN archive_bd09 p
    ON p.gps_time >= i.at - INTERVAL 30 SECOND AND p.gps_time <= i.at + INTERVAL 30 SECOND
)
QUALIFY row_number() OVER (PARTITION BY "at", vehicle_id
                           ORDER BY abs(epoch_us(gps_time) - epoch_us("at")), gps_time, speed, wgs_lat, wgs_lng, regexp_replace(wgs_line, '路$', '')) = 1
