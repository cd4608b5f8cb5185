-- Every key/value write with its typed fields; parsed is false when the value fails its key's rule.
SELECT write_id, kv_key, written_at, ttl_s, parsed,
       CASE WHEN parsed AND kv_key = 'bus:indicators:online_count' THEN online END AS online_count,
       CASE WHEN parsed AND kv_key = 'bus:indicators:avg_speed' THEN speed END AS avg_speed,
       CASE WHEN parsed AND kv_key = 'bus:indicators:avg_speed' THEN label END AS traffic_status,
       CASE WHEN parsed AND kv_key = 'bus:indicators:status_dist' THEN mv END AS moving,
       CASE WHEN parsed AND kv_key = 'bus:indicators:status_dist' THEN pk END AS parking,
       CASE WHEN parsed AND kv_key = 'bus:indicators:status_dist' THEN off END AS offline,
       CASE WHEN parsed AND kv_key = 'bus:indicators:top5_lines' THEN top END AS top5_lines,
       CASE WHEN parsed AND kv_key = 'bus:latest_time' THEN clock END AS latest_time
FROM (
  SELECT *,
    CASE kv_key
      WHEN 'bus:indicators:online_count' THEN online IS NOT NULL
      WHEN 'bus:indicators:avg_speed' THEN speed IS NOT NULL
      WHEN 'bus:indicators:status_dist' THEN coalesce(is_obj AND mv IS NOT NULL AND pk IS NOT NULL AND off IS NOT NULL, false)
      WHEN 'bus:indicators:top5_lines' THEN coalesce(top_ok, false)
      WHEN 'bus:latest_time' THEN clock IS NOT NULL
      ELSE false END AS parsed
  FROM (
    SELECT write_id, kv_key, kv_value, written_at, ttl_s,
      CASE WHEN regexp_full_match(kv_value, '-?[0-9]+') THEN TRY_CAST(kv_value AS BIGINT) END AS online,
      CASE WHEN regexp_full_match(split_part(kv_value, '|', 1), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                AND isfinite(TRY_CAST(trim(split_part(kv_value, '|', 1)) AS DOUBLE))
           THEN TRY_CAST(trim(split_part(kv_value, '|', 1)) AS DOUBLE) END AS speed,
      CASE WHEN strpos(kv_value, '|') > 0 THEN split_part(kv_value, '|', 2) ELSE '通畅' END AS label,
      json_type(j) = 'OBJECT' AS is_obj,
      CASE WHEN json_type(jo, '$.moving') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(jo, '$.moving') AS BIGINT) END AS mv,
      CASE WHEN json_type(jo, '$.parking') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(jo, '$.parking') AS BIGINT) END AS pk,
      CASE WHEN json_type(jo, '$.offline') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(jo, '$.offline') AS BIGINT) END AS off,
      CASE WHEN ja IS NOT NULL
           THEN coalesce(list_bool_and(list_transform(CAST(json_extract(ja, '$[*]') AS JSON[]),
                  lambda e: json_type(e) = 'OBJECT' AND json_type(e, '$.line') = 'VARCHAR'
                       AND json_type(e, '$.count') IN ('BIGINT', 'UBIGINT'))), true) END AS top_ok,
      CASE WHEN ja IS NOT NULL
           THEN list_transform(CAST(json_extract(ja, '$[*]') AS JSON[]),
                  lambda e: {'line': json_extract_string(e, '$.line'), 'count': TRY_CAST(json_extract(e, '$.count') AS BIGINT)}) END
        AS top,
      CASE WHEN regexp_full_match(split_part(kv_value, '.', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(split_part(kv_value, '.', 1), '%Y-%m-%d %H:%M:%S') END AS clock
    FROM (
      SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS jo, CASE WHEN json_type(j) = 'ARRAY' THEN j END AS ja
      FROM (SELECT *, CASE WHEN json_valid(kv_value) THEN kv_value END AS j FROM board_writes)
    )
  )
)
