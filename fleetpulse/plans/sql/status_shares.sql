WITH d AS (
  SELECT window_start, count(*) FILTER (WHERE speed > 0) AS moving, count(*) FILTER (WHERE NOT speed > 0) AS parking,
         90 - count(*) AS offline
  FROM (
    SELECT window_start, vehicle_id, speed
    FROM (SELECT *, make_timestamp((epoch_us(gps_time) // 60000000) * 60000000) AS window_start FROM pings)
    QUALIFY row_number() OVER (PARTITION BY window_start, vehicle_id ORDER BY gps_time DESC, msg_offset DESC) = 1
  ) GROUP BY window_start
)
SELECT window_start, status, vehicles, moving + parking + offline AS total,
       CASE WHEN moving + parking + offline > 0
            THEN round(vehicles / (moving + parking + offline) * 100e0, 1) ELSE 0e0 END AS percent
FROM d, LATERAL (SELECT unnest(['moving', 'parking', 'offline']) AS status,
                        unnest([moving, parking, offline]) AS vehicles)
