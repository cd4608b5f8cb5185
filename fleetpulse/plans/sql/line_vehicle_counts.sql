-- Six-minute windows every two minutes: each ping lies in the three windows starting at its
-- two-minute slice and the two before it.
SELECT window_start, window_start + INTERVAL 360 SECOND AS window_end, line, count(DISTINCT vehicle_id) AS vehicle_count
FROM (
  SELECT make_timestamp((epoch_us(gps_time) // 120000000) * 120000000 - k * 120000000) AS window_start, line, vehicle_id
  FROM pings, (SELECT unnest([0, 1, 2]) AS k)
) GROUP BY window_start, line
