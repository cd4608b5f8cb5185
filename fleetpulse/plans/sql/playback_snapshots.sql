SELECT r.request_id, s.plate, s.gps_time, s.lng, s.lat, s.speed, s.line, s.color
FROM playback_instants r JOIN snapshot_rows s USING ("at")
