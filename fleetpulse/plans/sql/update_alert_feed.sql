SELECT CAST(row_number() OVER (ORDER BY src, t DESC, o DESC, p) AS INTEGER) AS position,
       plate, speed, alert_type, alert_time, lng, lat, line
FROM (
  (SELECT 0 AS src, arrival_time AS t, msg_offset AS o, 0 AS p, plate, speed, alert_type, alert_time, lng, lat, line
   FROM decoded_alerts ORDER BY arrival_time DESC, msg_offset DESC LIMIT 50)
  UNION ALL
  (SELECT 1, NULL, NULL, row_number() OVER (ORDER BY alert_id DESC), plate, speed, alert_type, alert_time, lng, lat, line
   FROM alert_history ORDER BY alert_id DESC LIMIT 50)
) ORDER BY src, t DESC, o DESC, p LIMIT 50
