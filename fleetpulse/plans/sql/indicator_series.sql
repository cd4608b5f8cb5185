SELECT "at", online_count, top5_lines, avg_speed, traffic_status, moving, parking, offline FROM legacy_indicator_rows
