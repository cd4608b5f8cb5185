SELECT r.request_id, l.online_count, l.top5_lines, l.avg_speed, l.traffic_status, l.moving, l.parking, l.offline
FROM playback_instants r JOIN legacy_indicator_rows l USING ("at")
