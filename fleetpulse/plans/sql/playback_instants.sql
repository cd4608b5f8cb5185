-- Valid playback requests and their local instants (seconds 0).
SELECT request_id, CAST(d AS TIMESTAMP) + to_hours(h) + to_minutes(m) AS "at"
FROM (
  SELECT request_id,
         CASE WHEN regexp_full_match(service_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(service_date, '%Y-%m-%d') END AS d,
         CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[1], '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(trim(parts[1]) AS INTEGER) END AS h,
         CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[2], '\s*[+-]?[0-9]+\s*')
              THEN TRY_CAST(trim(parts[2]) AS INTEGER) END AS m
  FROM (SELECT request_id, service_date, string_split(clock_text, ':') AS parts FROM playback_requests)
) WHERE d IS NOT NULL AND h BETWEEN 0 AND 23 AND m BETWEEN 0 AND 59
