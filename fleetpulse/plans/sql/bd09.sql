-- WGS-84 -> GCJ-02 -> BD-09 for every decoded ping (the formulas of the reprojection module).
SELECT *,
  sqrt(gcj_lng * gcj_lng + gcj_lat * gcj_lat) + 0.00002e0 * sin(gcj_lat * 3000e0 * pi() / 180e0) AS _z,
  atan2(gcj_lat, gcj_lng) + 0.000003e0 * cos(gcj_lng * 3000e0 * pi() / 180e0) AS _t,
  (sqrt(gcj_lng * gcj_lng + gcj_lat * gcj_lat) + 0.00002e0 * sin(gcj_lat * 3000e0 * pi() / 180e0))
    * cos(atan2(gcj_lat, gcj_lng) + 0.000003e0 * cos(gcj_lng * 3000e0 * pi() / 180e0)) + 0.0065e0 AS bd_lng,
  (sqrt(gcj_lng * gcj_lng + gcj_lat * gcj_lat) + 0.00002e0 * sin(gcj_lat * 3000e0 * pi() / 180e0))
    * sin(atan2(gcj_lat, gcj_lng) + 0.000003e0 * cos(gcj_lng * 3000e0 * pi() / 180e0)) + 0.006e0 AS bd_lat
FROM (
  SELECT *,
    lng + 180e0 * e_off / (6378245e0 / sqrt(m) * cos(r) * pi()) AS gcj_lng,
    lat + 180e0 * n_off / (6378245e0 * (1 - 0.00669342162296594323e0) / pow(m, 1.5e0) * pi()) AS gcj_lat
  FROM (
    SELECT *,
      1 - 0.00669342162296594323e0 * pow(sin(r), 2) AS m,
      -100e0 + 2e0 * x + 3e0 * y + 0.2e0 * y * y + 0.1e0 * x * y + 0.2e0 * sqrt(abs(x))
        + (20e0 * sin(6e0 * pi() * x) + 20e0 * sin(2e0 * pi() * x)) * 2e0 / 3e0
        + (20e0 * sin(pi() * y) + 40e0 * sin(pi() * y / 3e0)) * 2e0 / 3e0
        + (160e0 * sin(pi() * y / 12e0) + 320e0 * sin(pi() * y / 30e0)) * 2e0 / 3e0 AS n_off,
      300e0 + x + 2e0 * y + 0.1e0 * x * x + 0.1e0 * x * y + 0.1e0 * sqrt(abs(x))
        + (20e0 * sin(6e0 * pi() * x) + 20e0 * sin(2e0 * pi() * x)) * 2e0 / 3e0
        + (20e0 * sin(pi() * x) + 40e0 * sin(pi() * x / 3e0)) * 2e0 / 3e0
        + (150e0 * sin(pi() * x / 12e0) + 300e0 * sin(pi() * x / 30e0)) * 2e0 / 3e0 AS e_off
    FROM (SELECT *, lng - 105e0 AS x, lat - 35e0 AS y, lat / 180e0 * pi() AS r FROM pings)
  )
)
