SELECT payload, count(*) AS copies,
       (list(msg_offset ORDER BY arrival_time, msg_offset))[1] AS first_offset,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival,
       max(CASE WHEN reason IS NULL THEN vehicle_id END) AS vehicle_id
FROM classified GROUP BY payload HAVING count(*) >= 2
