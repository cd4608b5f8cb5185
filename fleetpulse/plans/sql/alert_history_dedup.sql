SELECT min(alert_id) AS alert_id, plate, speed, alert_type, alert_time, lng, lat, line
FROM alert_history GROUP BY plate, speed, alert_type, alert_time, lng, lat, line
