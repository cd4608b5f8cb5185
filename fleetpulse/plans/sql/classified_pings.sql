-- Every ping message with its decoded fields and the first reject reason (NULL when accepted).
SELECT
  msg_offset, arrival_time, payload,
  CASE
    WHEN txt IS NULL THEN 'bad_utf8'
    WHEN keys IS NULL THEN 'bad_json'
    WHEN NOT list_has_all(keys, ['chehao', 'gpsTime', 'lat', 'lng', 'speed', 'line']) THEN 'missing_key'
    WHEN vehicle IS NULL OR vehicle = '' THEN 'missing_vehicle'
  END AS reason,
  vehicle AS vehicle_id,
  coalesce(gps, date_trunc('second', (arrival_time AT TIME ZONE 'UTC') + INTERVAL 8 HOUR)) AS gps_time,
  coalesce(lat, 0e0) AS lat,
  coalesce(lng, 0e0) AS lng,
  coalesce(speed, 0e0) AS speed,
  coalesce(line_raw, '未知') AS line,
  coalesce(station_raw, '未知') AS station,
  gps IS NULL AS time_replaced,
  (lat IS NULL OR lng IS NULL OR speed IS NULL) AS number_replaced
FROM (
  SELECT *,
    regexp_replace(chehao_raw, '^\s+|\s+$', '', 'g') AS vehicle,
    CASE WHEN regexp_full_match(gps_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]*)?')
         THEN try_strptime(substr(gps_raw, 1, 19), '%Y-%m-%d %H:%M:%S') END AS gps,
    CASE WHEN regexp_full_match(lat_raw, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              AND isfinite(TRY_CAST(trim(lat_raw) AS DOUBLE)) THEN TRY_CAST(trim(lat_raw) AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(lng_raw, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              AND isfinite(TRY_CAST(trim(lng_raw) AS DOUBLE)) THEN TRY_CAST(trim(lng_raw) AS DOUBLE) END AS lng,
    CASE WHEN regexp_full_match(speed_raw, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              AND isfinite(TRY_CAST(trim(speed_raw) AS DOUBLE)) THEN TRY_CAST(trim(speed_raw) AS DOUBLE) END AS speed
  FROM (
    SELECT *,
      CASE WHEN keys IS NOT NULL THEN json_extract_string(txt, '$.chehao') END AS chehao_raw,
      CASE WHEN keys IS NOT NULL THEN json_extract_string(txt, '$.gpsTime') END AS gps_raw,
      CASE WHEN keys IS NOT NULL THEN json_extract_string(txt, '$.lat') END AS lat_raw,
      CASE WHEN keys IS NOT NULL THEN json_extract_string(txt, '$.lng') END AS lng_raw,
      CASE WHEN keys IS NOT NULL THEN json_extract_string(txt, '$.speed') END AS speed_raw,
      CASE WHEN keys IS NOT NULL THEN json_extract_string(txt, '$.line') END AS line_raw,
      CASE WHEN keys IS NOT NULL THEN json_extract_string(txt, '$.station') END AS station_raw
    FROM (
      SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                     THEN json_keys(txt) END AS keys
      FROM (SELECT msg_offset, arrival_time, payload, try(decode(payload)) AS txt FROM ping_messages)
    )
  )
)
