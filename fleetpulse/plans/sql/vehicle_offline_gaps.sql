SELECT vehicle_id, service_date, gap_start, gps_time AS gap_end,
       CAST(date_diff('second', gap_start, gps_time) AS BIGINT) AS gap_s
FROM (
  SELECT vehicle_id, service_date, gps_time,
         lag(gps_time) OVER (PARTITION BY vehicle_id, service_date ORDER BY gps_time) AS gap_start
  FROM (SELECT DISTINCT vehicle_id, CAST(gps_time AS DATE) AS service_date, gps_time FROM pings)
) WHERE gap_start IS NOT NULL AND date_diff('second', gap_start, gps_time) >= 600
