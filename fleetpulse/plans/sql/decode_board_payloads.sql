SELECT write_id, kv_key, parsed, online_count, avg_speed, traffic_status, moving, parking, offline, top5_lines,
       latest_time
FROM decoded_board
