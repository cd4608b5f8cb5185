SELECT position, time, alert_type, plate, speed, line FROM alert_rows
