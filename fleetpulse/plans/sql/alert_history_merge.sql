SELECT msg_offset, plate, speed, alert_type, alert_time, lng, lat, line FROM decoded_alerts d
WHERE NOT EXISTS (SELECT 1 FROM alert_history h WHERE h.plate = d.plate AND h.alert_time = d.alert_time
                  AND h.alert_type = d.alert_type AND h.speed = d.speed)
QUALIFY row_number() OVER (PARTITION BY plate, alert_time, alert_type, speed ORDER BY arrival_time, msg_offset) = 1
