SELECT 'FeatureCollection' AS type, count(*) AS count,
       list({'type': 'Feature',
             'geometry': {'type': 'Point', 'coordinates': [lng, lat]},
             'properties': {'plate': vehicle_id, 'speed': speed, 'line': line,
                            'color': CASE WHEN status = 'moving' THEN 'green' ELSE 'red' END}}
            ORDER BY vehicle_id) AS features
FROM vehicle_latest
