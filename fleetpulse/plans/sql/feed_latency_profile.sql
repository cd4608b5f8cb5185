SELECT CAST(gps_time AS DATE) AS service_date, CAST(hour(gps_time) AS INTEGER) AS hour, count(*) AS ping_count,
       count(*) FILTER (WHERE lag_s > 120) AS late_count, max(lag_s) AS max_lag_s, avg(lag_s) AS mean_lag_s
FROM (
  SELECT gps_time,
         (epoch_us((arrival_time AT TIME ZONE 'UTC') + INTERVAL 8 HOUR) - epoch_us(gps_time)) / 1e6 AS lag_s
  FROM pings WHERE NOT time_replaced
) GROUP BY 1, 2
