SELECT r.request_id, CAST(coalesce(len(f.features), 0) AS BIGINT) AS count, coalesce(f.features, []) AS features
FROM playback_instants r LEFT JOIN (
  SELECT r2.request_id,
         list({'type': 'Feature', 'geometry': {'type': 'Point', 'coordinates': [s.lng, s.lat]},
               'properties': {'plate': s.plate, 'speed': s.speed, 'line': s.line, 'color': s.color}}
              ORDER BY s.plate) AS features
  FROM playback_instants r2 JOIN snapshot_rows s USING ("at") GROUP BY r2.request_id
) f USING (request_id)
