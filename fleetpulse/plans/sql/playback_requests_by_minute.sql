SELECT "at", count(*) AS request_count FROM playback_instants GROUP BY 1
