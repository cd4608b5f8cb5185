SELECT CAST(alert_time AS DATE) AS service_date, CAST(hour(alert_time) AS INTEGER) AS hour, line, alert_type,
       count(*) AS alert_count, count(DISTINCT plate) AS vehicle_count
FROM (SELECT DISTINCT plate, speed, alert_type, alert_time, lng, lat, line FROM alert_history)
GROUP BY 1, 2, 3, 4
