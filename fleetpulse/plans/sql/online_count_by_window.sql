SELECT make_timestamp((epoch_us(gps_time) // 60000000) * 60000000) AS window_start,
       make_timestamp((epoch_us(gps_time) // 60000000) * 60000000) + INTERVAL 60 SECOND AS window_end,
       count(DISTINCT vehicle_id) AS online_count
FROM pings GROUP BY 1, 2
