-- Legacy indicators for every instant in `instants`: a closed window of 30 s either side, lines ranked
-- with the unknown line included, the moving average rounded to tenths, and defaults for instants without pings.
WITH cand AS (
  SELECT i."at" AS "at", p.* FROM instants i JOIN archive_pings p
    ON p.gps_time >= i."at" - INTERVAL 30 SECOND AND p.gps_time <= i."at" + INTERVAL 30 SECOND
), last AS (
  SELECT "at", vehicle_id, speed FROM cand
  QUALIFY row_number() OVER (PARTITION BY "at", vehicle_id ORDER BY gps_time DESC, speed DESC) = 1
), counts AS (
  SELECT "at", count(*) AS online_count, count(*) FILTER (WHERE speed > 0) AS moving,
         count(*) FILTER (WHERE speed = 0) AS parking
  FROM last GROUP BY "at"
), speeds AS (
  -- Speeds in billionths, so that the mean is exact; "unit" is a tenth of the mean times the count.
  SELECT "at", sum(CAST(CAST(speed AS DECIMAL(28, 9)) * 1000000000 AS HUGEINT)) AS total, count(*) * CAST(100000000 AS HUGEINT) AS unit
  FROM cand WHERE speed > 0 GROUP BY "at"
), rounded AS (
  SELECT "at", (total // unit + CASE WHEN 2 * (total % unit) > unit OR (2 * (total % unit) = unit AND (total // unit) % 2 = 1)
                                     THEN 1 ELSE 0 END) / 10e0 AS avg_speed FROM speeds
), lines AS (
  SELECT "at", regexp_replace(line, '路$', '') AS line, count(DISTINCT vehicle_id) AS cnt FROM cand GROUP BY 1, 2
), top AS (
  SELECT "at", list({'line': line, 'count': cnt} ORDER BY rn) AS top5
  FROM (SELECT *, row_number() OVER (PARTITION BY "at" ORDER BY cnt DESC, line) AS rn FROM lines)
  WHERE rn <= 5 GROUP BY "at"
)
SELECT i."at" AS "at",
       coalesce(c.online_count, 0) AS online_count,
       coalesce(t.top5, []) AS top5_lines,
       CASE WHEN c.online_count IS NULL THEN 0e0 ELSE coalesce(r.avg_speed, 0e0) END AS avg_speed,
       CASE WHEN c.online_count IS NULL THEN '通畅'
            WHEN coalesce(r.avg_speed, 0e0) > 35 THEN '通畅'
            WHEN coalesce(r.avg_speed, 0e0) >= 25 THEN '缓行' ELSE '拥堵' END AS traffic_status,
       coalesce(c.moving, 0) AS moving, coalesce(c.parking, 0) AS parking,
       90 - coalesce(c.online_count, 0) AS offline
FROM instants i LEFT JOIN counts c USING ("at") LEFT JOIN rounded r USING ("at") LEFT JOIN top t USING ("at")
