SELECT CAST(row_number() OVER (ORDER BY alert_id DESC) AS INTEGER) AS position,
       alert_id, plate, speed, alert_type, alert_time, lng, lat, line
FROM alert_history ORDER BY alert_id DESC LIMIT 50
