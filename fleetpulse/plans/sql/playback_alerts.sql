SELECT r.request_id, a.position, a.time, a.alert_type, a.plate, a.speed, a.line
FROM playback_instants r JOIN alert_rows a USING ("at")
