SELECT vehicle_id, gps_time,
       CASE WHEN lat IS NULL OR lng IS NULL THEN 0e0 ELSE lat END AS lat,
       CASE WHEN lat IS NULL OR lng IS NULL THEN 0e0 ELSE lng END AS lng,
       coalesce(speed, 0e0) AS speed, line, station,
       (lat IS NULL OR lng IS NULL) AS coords_zeroed, speed IS NULL AS speed_zeroed
FROM archive_classified WHERE vehicle_id IS NOT NULL AND gps_time IS NOT NULL
