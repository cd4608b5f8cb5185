-- Visits of buses to stations and the seconds since the route's last one there that day.
SELECT line, station, vehicle_id, arrived_at, left_at,
       CAST(epoch(arrived_at) - epoch(lag(arrived_at) OVER (PARTITION BY line, station, day ORDER BY arrived_at, vehicle_id)) AS BIGINT) AS headway_s
FROM (
  SELECT vehicle_id, day, run, line, station, min(gps_time) AS arrived_at, max(gps_time) AS left_at
  FROM (
    SELECT *, sum(begins) OVER (PARTITION BY vehicle_id, day ORDER BY n) AS run
    FROM (
      SELECT *, CASE WHEN lag(line) OVER track = line AND lag(station) OVER track = station THEN 0 ELSE 1 END AS begins,
             row_number() OVER track AS n
      FROM (SELECT *, CAST(gps_time AS DATE) AS day FROM archive_pings WHERE line <> '未知' AND station <> '未知')
      WINDOW track AS (PARTITION BY vehicle_id, day ORDER BY gps_time, line, station)
    )
  ) GROUP BY vehicle_id, day, run, line, station
)
