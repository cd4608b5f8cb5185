SELECT msg_offset, coalesce(json_extract_string(txt, '$.plate'), 'null') AS plate,
       coalesce(CASE WHEN regexp_full_match(json_extract_string(txt, '$.speed'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                     AND isfinite(TRY_CAST(trim(json_extract_string(txt, '$.speed')) AS DOUBLE))
                THEN TRY_CAST(trim(json_extract_string(txt, '$.speed')) AS DOUBLE) END, 0e0) AS speed,
       coalesce(json_extract_string(txt, '$.type'), 'null') AS alert_type,
       alert_time,
       coalesce(CASE WHEN regexp_full_match(json_extract_string(txt, '$.lng'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                     AND isfinite(TRY_CAST(trim(json_extract_string(txt, '$.lng')) AS DOUBLE))
                THEN TRY_CAST(trim(json_extract_string(txt, '$.lng')) AS DOUBLE) END, 0e0) AS lng,
       coalesce(CASE WHEN regexp_full_match(json_extract_string(txt, '$.lat'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                     AND isfinite(TRY_CAST(trim(json_extract_string(txt, '$.lat')) AS DOUBLE))
                THEN TRY_CAST(trim(json_extract_string(txt, '$.lat')) AS DOUBLE) END, 0e0) AS lat,
       coalesce(json_extract_string(txt, '$.line'), 'null') AS line
FROM (
  SELECT *, CASE WHEN regexp_full_match(split_part(json_extract_string(txt, '$.time'), '.', 1),
                                        '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(split_part(json_extract_string(txt, '$.time'), '.', 1), '%Y-%m-%d %H:%M:%S') END
              AS alert_time
  FROM (SELECT msg_offset, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS txt
        FROM (SELECT msg_offset, try(decode(payload)) AS t FROM alert_messages))
  WHERE txt IS NOT NULL
    AND list_has_all(json_keys(txt), ['time', 'type', 'plate', 'speed', 'line', 'lng', 'lat'])
) WHERE alert_time IS NOT NULL
