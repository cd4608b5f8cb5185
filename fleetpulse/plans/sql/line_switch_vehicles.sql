SELECT vehicle_id, service_date, CAST(len(lines) AS BIGINT) AS line_count, lines FROM (
  SELECT vehicle_id, CAST(gps_time AS DATE) AS service_date, list_sort(list(DISTINCT line)) AS lines
  FROM pings WHERE line <> '未知' GROUP BY 1, 2
) WHERE len(lines) >= 2
