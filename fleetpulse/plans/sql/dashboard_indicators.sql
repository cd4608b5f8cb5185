WITH t AS (SELECT max(written_at) AS as_of FROM board_writes),
live AS (
  SELECT d.* FROM decoded_board d, t WHERE d.written_at <= t.as_of
  QUALIFY row_number() OVER (PARTITION BY kv_key ORDER BY written_at DESC, write_id DESC) = 1
     AND (ttl_s IS NULL OR t.as_of < written_at + to_seconds(ttl_s))
), ok AS (SELECT * FROM live WHERE parsed)
SELECT coalesce((SELECT online_count FROM ok WHERE kv_key = 'bus:indicators:online_count'), 0) AS online_count,
       coalesce((SELECT top5_lines FROM ok WHERE kv_key = 'bus:indicators:top5_lines'), []) AS top5_lines,
       coalesce((SELECT avg_speed FROM ok WHERE kv_key = 'bus:indicators:avg_speed'), 0e0) AS avg_speed,
       coalesce((SELECT traffic_status FROM ok WHERE kv_key = 'bus:indicators:avg_speed'), '通畅') AS traffic_status,
       coalesce((SELECT moving FROM ok WHERE kv_key = 'bus:indicators:status_dist'), 0) AS moving,
       coalesce((SELECT parking FROM ok WHERE kv_key = 'bus:indicators:status_dist'), 0) AS parking,
       coalesce((SELECT offline FROM ok WHERE kv_key = 'bus:indicators:status_dist'), 90) AS offline
