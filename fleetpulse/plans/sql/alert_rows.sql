-- The first 50 speed alerts per instant in `instants`, oldest first.
SELECT "at", CAST(position AS INTEGER) AS position, strftime(gps_time, '%Y-%m-%d %H:%M:%S') AS time, alert_type,
       vehicle_id AS plate, speed, regexp_replace(line, '路$', '') AS line
FROM (
  SELECT i.at, p.*, CASE WHEN p.speed > 60 THEN '超速' ELSE '低速' END AS alert_type,
         row_number() OVER (PARTITION BY i.at ORDER BY p.gps_time, p.vehicle_id, p.speed, regexp_replace(p.line, '路$', '')) AS position
  FROM instants i JOIN archive_pings p
    ON p.gps_time >= i.at - INTERVAL 30 SECOND AND p.gps_time <= i.at + INTERVAL 30 SECOND
  WHERE p.speed > 60 OR (p.speed > 0 AND p.speed < 20)
) WHERE position <= 50
