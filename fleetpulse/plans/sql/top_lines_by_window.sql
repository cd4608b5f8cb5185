SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, line, vehicle_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY vehicle_count DESC, line ASC) AS rank
  FROM (
    SELECT window_start, window_start + INTERVAL 360 SECOND AS window_end, line,
           count(DISTINCT vehicle_id) AS vehicle_count
    FROM (
      SELECT make_timestamp((epoch_us(gps_time) // 120000000) * 120000000 - k * 120000000) AS window_start,
             line, vehicle_id
      FROM pings, (SELECT unnest([0, 1, 2]) AS k) WHERE line <> '未知'
    ) GROUP BY window_start, line
  )
) WHERE rank <= 5
